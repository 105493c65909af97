"""DuckDB equivalents of the parts of the corpus jobs that can be expressed in SQL."""

UNIGRAM_SCORES_SQL = r"""
with tokens as (
    select doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), '')) as token
    from (
        select *, xor(list_reduce(
            flatten([[ascii(digit)::bigint, 0, 0, 0, 0, 0, 0, 0] for digit in string_split(doc_id::varchar, '')]),
            lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384), 4294967295
        ), 4294967295) % 7 = 2 as held_out
        from documents
    )
),
counts as (select token, count(*) as n from tokens where not held_out group by token),
totals as (select sum(n)::bigint as train_tokens, sum(n + 1) + 1 as shares from counts)
select doc_id, held_out, count(*) as n_tokens, count(n) as n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 1) / shares)) as base_score
from tokens left join counts using (token), totals
group by all
"""
