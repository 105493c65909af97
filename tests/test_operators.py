from collections import Counter
from datetime import date, datetime, timedelta
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, when

from tallyworks.functions import calendar, normal
from tallyworks.functions.text import bag_of_words, terms
from tallyworks.models.distributions import normal_above
from tallyworks.operators import ordering, sampling
from tallyworks.operators.batches import BatchAggregator, to_vector
from tallyworks.operators.components import with_component
from tallyworks.operators.frames import collect_bounded, create_local_df
from tallyworks.operators.joins import prepare_lookup
from tallyworks.operators.quantiles import exact_quantiles
from tallyworks.operators.stemming import with_stem
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_rows,
    configured,
    get_physical_plan,
)

# Examples from Porter's paper plus edge cases, each paired with its expected stem after all five steps.
STEMS = """
caresses caress, ponies poni, ties ti, cats cat, feed feed, agreed agre, plastered plaster, bled bled,
motoring motor, sing sing, conflated conflat, troubled troubl, sized size, hopping hop, falling fall,
hissing hiss, fizzed fizz, failing fail, filing file, happy happi, sky sky, relational relat,
conditional condit, rational ration, digitizer digit, vietnamization vietnam, feudalism feudal,
decisiveness decis, hopefulness hope, sensibiliti sensibl, triplicate triplic, formative form,
electrical electr, revival reviv, allowance allow, airliner airlin, replacement replac, adoption adopt,
communism commun, probate probat, rate rate, cease ceas, controll control, roll roll,
generalizations gener, oscillators oscil, agreement agreement, opinion opinion, toying toi,
syzygy syzygi, yes ye, as as, cafés cafés
"""


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return skewed data with one hot group key, some null keys, and about a third of rows tied on one value."""
    rng = np.random.default_rng(1)
    values = np.where(rng.random(3000) < 1 / 3, 0.5, rng.random(3000).round(3))
    groups = rng.choice(["hot", "cold", None], 3000, p=[0.8, 0.1, 0.1])
    return pd.DataFrame(
        {
            "id": range(3000),
            "group": groups,
            "value": values,
            "label": rng.random(3000) < values,
        }
    )


def test_porter_stemming(spark):
    expected = [pair.split() for pair in STEMS.split(",")]
    assert_rows(
        with_stem(
            spark.createDataFrame(expected, "word string, x string").drop("x"), "word"
        ),
        expected,
    )


def test_bag_of_words_counts_terms(spark):
    texts = spark.createDataFrame(
        [("Hop on pop, a HOP",), ("",), (None,)], "text string"
    )
    assert_rows(
        texts.select(inline(bag_of_words(terms("text")))),
        [("hop", 2), ("on", 1), ("pop", 1)],
    )


def test_week_functions_at_year_boundaries(spark):
    days = [
        date(year, 1, 1) + timedelta(offset)
        for year in range(2000, 2029)
        for offset in range(-8, 9)
    ]
    weeks = spark.createDataFrame(zip(days), "day date").select(
        "day",
        calendar.sunday_week_number("day"),
        calendar.week_ending_sunday("day").cast("date"),
    )
    assert_rows(
        weeks,
        [(day, int(f"{day:%U}"), day + timedelta(6 - day.weekday())) for day in days],
    )


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    texts = [
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "2024-02-29 24:00:00",
        "2024-02-29T01:00:00",
        "2024-02-29",
    ]
    parsed_df = spark.createDataFrame(zip(texts), "text string").select(
        calendar.parse_timestamp("text")
    )
    assert_rows(parsed_df, [(datetime(2024, 2, 29, 23, 59, 59),), *[(None,)] * 4])


def test_normal_quantile_and_sf_expressions_match_reference(spark):
    points = [(z, NormalDist().cdf(z)) for z in np.linspace(-5, 5, 41).tolist()] + [
        (-7.0, normal_above(7))
    ]
    df = spark.createDataFrame(points, "z double, p double")
    actual = df.select(
        "*", normal.normal_quantile(col("p")), normal.normal_sf(-col("z"))
    ).collect()
    for z, p, quantile, probability in actual:
        assert (quantile, probability) == (
            pytest.approx(z, abs=1e-9),
            pytest.approx(p, rel=1e-9, abs=0),
        )


def test_positions_and_running_totals_across_partitions(spark, skewed):
    sorted_pdf = skewed.sort_values(["value", "id"])
    grouped_values = sorted_pdf.groupby("group", dropna=False).value
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_df = ordering.with_position(
            spark.createDataFrame(skewed), ["value", "id"]
        )
        totals_df = ordering.with_running_totals(
            indexed_df, ["value", "id"], ["value"], by=["group"]
        )
    assert len(indexed_df.inputFiles()) == 8
    assert "SinglePartition" not in get_physical_plan(totals_df)
    expected = zip(
        sorted_pdf.id,
        range(3000),
        grouped_values.cumsum(),
        grouped_values.transform("sum"),
        strict=True,
    )
    assert_rows(
        totals_df.select("id", "position", "running_value", "total_value"), expected
    )


def test_exact_quantiles_across_partitions(spark, skewed):
    probabilities = {"least": 0.0, "low": 0.013, "middle": 0.5, "most": 1.0}
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = exact_quantiles(
            spark.createDataFrame(skewed), "value", probabilities, ["group"]
        ).fillna("none")
    expected = (
        skewed.fillna("none")
        .groupby("group")
        .value.quantile(list(probabilities.values()))
        .unstack()
    )
    assert_rows(actual, expected.itertuples())


@pytest.mark.parametrize("k", [3, 250])
def test_top_k_applies_partial_limit_before_shuffle(spark, skewed, k):
    top_k_df = ordering.top_k(
        spark.createDataFrame(skewed).repartition(8), k, ["value", "id"], by=["group"]
    )
    assert f"{k}, Partial" in get_physical_plan(top_k_df)
    assert_rows(
        top_k_df.select("id"),
        zip(
            skewed.sort_values(["value", "id"])
            .groupby("group", dropna=False)
            .head(k)
            .id
        ),
    )


def test_connected_components_of_chain_star_and_isolated_node(spark):
    edges = [(n, n + 1) for n in range(59)] + [(100, n) for n in range(100, 200)]
    nodes = spark.createDataFrame(zip([*range(60), *range(100, 201)]), "node bigint")
    labelled_df = with_component(
        nodes, "node", spark.createDataFrame(edges, "a bigint, b bigint")
    )
    component_stats = (
        labelled_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert_rows(component_stats, [(0, 59, 60), (100, 199, 100), (200, 200, 1)])


def test_tree_aggregation_merges_batch_sums(spark):
    total = BatchAggregator(spark.range(0, 1000, 1, 40)).total(
        lambda batch: np.array([to_vector(batch["id"]).sum(), 1])
    )
    assert total.tolist() == [499_500, 40]
    assert BatchAggregator(spark.range(0)).total(lambda batch: np.ones(1)) is None


def test_priority_sampling_preserves_high_weight_rows_and_total_weight(spark):
    points = spark.range(5000).withColumn(
        "weight", when(col("id") == 7, 2500.0).otherwise(1.0)
    )
    sample = dict(
        sampling.priority_sample(points, "id", "weight", 400, seed=1)
        .drop("rank")
        .collect()
    )
    assert (len(sample), sample[7], sum(sample.values())) == (
        400,
        2500,
        pytest.approx(7499, rel=0.1),
    )


def test_sample_with_replacement_from_large_population(spark):
    samples = sampling.sample_with_replacement(
        spark.range(200_000), "id", [5, 20], 100, seed=1
    ).toPandas()
    assert Counter(samples.groupby(["sample_size", "sample_no"]).size()) == {
        5: 100,
        20: 100,
    }
    assert samples.id.mean() == pytest.approx(100_000, rel=0.05)
    assert 2_450 < samples.id.nunique() < 2_500


def test_expand_copies_replicates_rows_in_chunks(spark):
    df = spark.createDataFrame(
        [("none", 0), ("few", 3), ("many", 10)], "name string, copies bigint"
    )
    assert_rows(
        sampling.expand_copies(df, chunk=3).groupBy("name").count(),
        [("few", 3), ("many", 10)],
    )


@pytest.mark.parametrize(
    "values",
    [
        [],
        [7] * 9,
        [3, -1, 2],
        [-(2**63), 2**63 - 1, 0, 0, -1, 1],
        [n**3 * (n % 3) for n in range(-900, 2003)],
    ],
    ids=["none", "equal", "fewer than runs", "extremes", "a third tied"],
)
def test_ntile_boundaries_match_sorted_split(spark, values):
    df = create_local_df(spark, zip([*values, None]), "value bigint")
    expected = [
        bucket[0] for bucket in np.array_split(sorted(values), 5)[1:] if len(bucket)
    ]
    assert ordering.ntile_boundaries(df, "value", 5) == expected


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(10**9).join(prepare_lookup(spark.range(5)), "id")
    )
    with configured(spark, NO_BROADCAST_CONFIG):
        assert "Broadcast" not in get_physical_plan(
            spark.range(10**9).join(prepare_lookup(spark.range(5)), "id")
        )


def test_skew_join_splits_hot_key_when_lookup_is_not_broadcast(spark):
    df = spark.range(0, 300_000, 1, 8).selectExpr("id", "if(id % 3 = 0, -1, id) as key")
    skew_join_config = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, NO_BROADCAST_CONFIG | skew_join_config):
        actual = df.join(prepare_lookup(df.groupBy("key").count()), "key").agg(
            count("id"), F.max("id"), F.max("count")
        )
        assert actual.collect() == [(300_000, 299_999, 100_000)]
    assert "skew=true" in get_physical_plan(actual)


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 2 numbers"):
        collect_bounded(spark.range(3), 2, "numbers")
