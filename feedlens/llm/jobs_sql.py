"""DuckDB equivalents of the jobs in :mod:`feedlens.llm.jobs` that can be expressed in SQL."""


def _words(pattern: str) -> str:
    lowercased = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return f"regexp_extract_all(coalesce({lowercased}, ''), '{pattern}') AS words"


_WHITESPACE_WORDS = _words(r"[^\x20\x09-\x0D]+")
_ALPHANUMERIC_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _word_ngrams_sql(length: int) -> str:
    starts = (
        f"range(1, if(len(words) = 0, 0, greatest(len(words) - {length - 1}, 1)) + 1)"
    )
    return f"[array_to_string(words[i : i + {length - 1}], ' ') FOR i IN {starts}]"


NEAR_DUPLICATES = f"""
WITH RECURSIVE
sets AS (SELECT doc_id, list_distinct({_word_ngrams_sql(5)}) AS shingles
         FROM (SELECT doc_id, {_WHITESPACE_WORDS} FROM documents)),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
          GROUP BY a.doc_id, b.doc_id, a.size, b.size
          HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reach AS (SELECT doc_id, doc_id AS reached FROM sets
          UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets
JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY ALL) USING (doc_id)"""

BENCHMARK_OVERLAP = f"""
WITH
docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} FROM documents),
wanted AS (SELECT item_id::VARCHAR AS item_id, unnest({_word_ngrams_sql(10)}) AS passage,
                  least(len(words), 10) AS size
           FROM (SELECT item_id, {_ALPHANUMERIC_WORDS} FROM benchmark)),
passages AS (SELECT doc_id, unnest(starts) AS start,
                    unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN starts])
                        AS passage
             FROM (SELECT *, range(1, len(words) - size + 2) AS starts
                   FROM docs JOIN (SELECT DISTINCT size FROM wanted) ON size <= len(words))),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
         FROM passages JOIN wanted USING (passage))
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
