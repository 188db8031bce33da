"""DuckDB reference queries for cross-checking the corpus results that can be expressed in SQL."""

NEAREST_VECTORS_SQL = """
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as vector
    from embeddings
    where len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
),
scores as (
    select query.vec_id as query_id, candidate.vec_id,
        list_inner_product(query.vector, candidate.vector)::bigint as score
    from vectors query
    join vectors candidate on query.vec_id != candidate.vec_id
    where query.vec_id % 50 = 0
)
select query_id,
    (row_number() over (partition by query_id order by score desc, vec_id))::int as rank,
    vec_id, score
from scores
qualify rank <= 5
"""

TEXT_MEASURES_SQL = r"""
with texts as (
    select doc_id, ifnull(text, '') as content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') as words,
        list_filter(split(content, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            as lines
    from documents
),
placed as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from texts),
windows as (
    select doc_id, place,
        list(word) over (
            partition by doc_id order by place rows between current row and 7 following) as run
    from placed
),
repeats as (
    select doc_id, place from windows
    where len(run) = 8
    qualify count(*) over (partition by doc_id, run) > 1
),
covered as (
    select doc_id, count(distinct place + step) as n from repeats, range(8) steps(step) group by all
)
select doc_id,
    len(words) as n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) as n_symbols,
    len(lines) - len(list_distinct(lines)) as n_dup_lines,
    ifnull(n, 0) as n_repeat_words,
    n_words < 20 or 100 * n_repeat_words > 30 * n_words as base_failed
from texts
left join covered using (doc_id)
"""

BENCHMARK_OVERLAPS_SQL = r"""
with texts as (
    select doc_id, null as item, text from documents
    union all
    select null, item_id::varchar, text from benchmark
),
worded as (
    select doc_id, item,
        regexp_extract_all(
            translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from texts
),
widths as (select distinct least(len(words), 10) as width from worded where item is not null),
placed as (
    select doc_id, item, width,
        unnest(list_transform(range(1, len(words) - width + 2), lambda place: {
            'place': place, 'run': array_to_string(words[place:place + width - 1], ' ')}),
            recursive := true)
    from worded, widths
    where width > 0 and (item is null or width = least(len(words), 10))
),
hits as (
    select document.doc_id, test.item, unnest(range(document.place, document.place + width)) as word
    from placed document
    join placed test using (width, run)
    where document.item is null and test.item is not null
),
found as (
    select doc_id, list(distinct word) as hit_words, list(distinct item order by item) as items
    from hits
    group by doc_id
)
select doc_id,
    len(words) as n_words,
    ifnull(len(hit_words), 0) as n_hit,
    ifnull(len(items), 0) as n_items,
    sha256(ifnull(array_to_string(items, ','), '')) as items_sha256,
    n_hit > 0 as contaminated,
    ifnull(len(list_filter(hit_words, lambda word: not list_contains(hit_words, word - 1))), 0)
        as n_passages
from worded
left join found using (doc_id)
where item is null
"""
