"""DDL schemas for the input tables."""

# Census record fields in file order, with their raw types.
CENSUS_FIELDS_SCHEMA = """
    age int, workerclass string, industrycode int, occupationcode int, education string, wageperhour int,
    student string, maritalstatus string, majorindustrycode string, majoroccode string, race string,
    hispanicorigin string, sex string, memberofl string, unemploymentreason string, employmentstat string,
    capttaingain int, capitalloss int, stockdivdend int, taxfilerstat string, previousresidence string,
    previousstate string, householdstat string, householdsummary string, instanceweight double,
    migrationcodemsa string, migrationcodechangereg string, migrationcodemovereg string, samehouse string,
    migrationsunbelt string, numberofemployee int, familymemberunder18 string, fatherbirthcountry string,
    motherbirthcountry string, countryofbirth string, citizenship string, employmenttype int,
    veteranadmin string, vetranbenifits int, weeksworked int, survey_year int, income string
"""

SCHEMAS = {
    "tweets": """
        id bigint, full_text string, created_at timestamp_ntz, source string, favorite_count int, retweet_count int,
        in_reply_to_status_id bigint, entities struct<hashtags array<struct<text string>>>, sent_by string,
        friend_of string, hand_label int
    """,
    "tweet_messages": "message_id bigint, received_at timestamp_ntz, payload string",
    "lexicon": "word string, idx bigint, vector array<float>, polarity double, is_stop boolean, lemma string",
    "census_records": f"record_id bigint, src_file string, {CENSUS_FIELDS_SCHEMA}",
    "app_users": """
        object_id bigint, creation_time timestamp_ntz, name string, email string, creation_source string,
        last_session_creation_time bigint, opted_in_to_mailing_list int, enabled_for_marketing_drip int,
        org_id bigint, invited_by_user_id bigint
    """,
    "user_logins": "user_id bigint, time_stamp timestamp_ntz, visited int",
    "riders": """
        rider_id bigint, city string, phone string, signup_date date, last_trip_date date, trips_in_first_30_days int,
        avg_dist double, avg_rating_by_driver double, avg_rating_of_driver double, avg_surge double, surge_pct double,
        weekday_pct double, black_car_user boolean
    """,
    "housing_tracts": """
        tract_id bigint, crim double, zn double, indus double, chas int, nox double, rm double, age double,
        dis double, rad int, tax double, ptratio double, green double, lstat double, price double
    """,
    "movie_reviews": "review_id bigint, critic string, fresh string, quote string, rtid bigint",
    "offer_responses": """
        customer_name string, offer_id bigint, campaign string, varietal string, min_qty int, discount int,
        origin string, past_peak boolean
    """,
    "aid_projects": """
        doc_no bigint, project_name string, countryshortname string, boardapprovaldate string, lendprojectcost bigint,
        mjtheme array<string>, mjtheme_namecode array<struct<name string, code string>>, mjthemecode string,
        majorsector_percent array<struct<name string, percent int>>, project_abstract struct<cdata string>
    """,
    "price_payloads": "payload_id bigint, body string",
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
}
