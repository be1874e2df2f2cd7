"""DuckDB SQL for the columns of :mod:`loanlab.llm.queries` that need no model or tokenizer."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
# CRC-32 of the id cast to a string, computed bitwise with the reflected polynomial 0xEDB88320.
_ID_BITS = "flatten([[(ascii(c) >> k & 1)::bigint for k in range(8)] for c in string_split(doc_id::varchar, '')])"
_ID_CRC32 = f"""xor(4294967295, list_reduce(
        [4294967295] || {_ID_BITS}, lambda crc, b: xor(crc >> 1, 3988292384 * (xor(crc, b) & 1))))"""

WORD_COUNT_SCORES = f"""
with tokens as (
    select doc_id, {_ID_CRC32} % 10 = 0 as held_out,
           unnest(list_append(regexp_extract_all({_LOWER}, {_WORD}), '')) as token
    from documents
), counts as (
    select token, count(*) as c from tokens where not held_out group by token
), totals as (
    select coalesce(sum(c), 0)::bigint as n, count(*) as v from counts
)
select doc_id, held_out, count(*) as n_tokens, count(c) as n_known, n as train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::double) / (n + 0.1::double * (v + 1)))) as base_score
from tokens left join counts using (token), totals
group by all
"""

QUALITY_COUNTS = f"""
with split as (
    select doc_id, coalesce(text, '') as whole, regexp_extract_all(whole, {_WORD}) as words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, {_WORD})) as lines
    from documents
), placed as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split
), windows as (
    select doc_id, place, word || ' ' || lead(word) over onward || ' ' || lead(word, 2) over onward as three
    from placed window onward as (partition by doc_id order by place)
), repeated as (
    select doc_id, place from windows where three is not null qualify count(*) over (partition by doc_id, three) > 1
), covered as (
    select doc_id, count(distinct place + step) as n from repeated, range(3) as steps(step) group by doc_id
)
select doc_id, len(words) as n_words, length(regexp_replace(whole, '[\\x20\\x09-\\x0D]', '', 'g')) as word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) as n_symbols, len(lines) - len(list_distinct(lines)) as n_dup_lines,
       coalesce(n, 0) as n_repeat_words, n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed
from split left join covered using (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
with recursive split as (
    select doc_id, regexp_extract_all({_LOWER}, {_WORD}) as words from documents
), sets as (
    select doc_id, case when len(words) < 2 then words else list_distinct(
        list_transform(list_zip(words[:-2], words[2:]), lambda pair: pair[1] || ' ' || pair[2])) end as members
    from split
), shingles as (
    select doc_id, len(members) as size, unnest(members) as shingle from sets
), links as materialized (
    select a.doc_id as one, b.doc_id as other
    from shingles a join shingles b using (shingle)
    group by one, other, a.size, b.size
    having 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach(doc_id, reached) as (
    select doc_id, doc_id from sets
    union
    select doc_id, other from reach join links on reached = one
)
select doc_id, len(members) as n_shingles, component_id, doc_id = component_id as kept
from sets join (select doc_id, min(reached) as component_id from reach group by doc_id) using (doc_id)
"""
