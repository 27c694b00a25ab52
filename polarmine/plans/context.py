"""Shared inputs of the jobs: tables, loaded resources and analysed corpora."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from polarmine.operators import corpus, dataset, resources
from polarmine.sources.tables import Tables, table_state


RESOURCE_TABLES = ("stop_words", "stem_rule_lines", "emoticon_lines", "foreign_lexicon_lines", "translation_lines")
_RESOURCES: dict[tuple, object] = {}


class Context:
    """Lazily loads the tables of one folder and the resources built from them."""

    def __init__(self, spark: SparkSession, folder: str, seed: int = 42):
        self.spark = spark
        self.folder = folder
        self.seed = seed
        self.tables = Tables(spark, folder)

    # resources -------------------------------------------------------------
    @cached_property
    def stop_words(self) -> DataFrame:
        return resources.load_stop_words(self.tables.stop_words)

    @cached_property
    def stem_rules(self) -> DataFrame:
        return resources.load_stem_rules(self.tables.stem_rule_lines)

    @cached_property
    def emoticon_lexicon(self) -> DataFrame:
        return resources.load_emoticon_lexicon(self.tables.emoticon_lines)

    @cached_property
    def resource_state(self) -> str:
        return table_state(self.spark, self.folder, RESOURCE_TABLES)

    def _memo(self, what: str, build):
        """Collected resources, reused by every job of this session until a resource table changes."""
        key = (self.spark.sparkContext.applicationId, self.resource_state, what)
        if key not in _RESOURCES:
            _RESOURCES[key] = build()
        return _RESOURCES[key]

    @property
    def text(self) -> resources.TextResources:
        return self._memo("text", lambda: resources.TextResources.collect(self.stop_words, self.stem_rules))

    @property
    def emoticon_sets(self) -> resources.EmoticonSets:
        return self._memo("emoticons", lambda: resources.EmoticonSets.collect(self.emoticon_lexicon))

    @cached_property
    def translated_lexicon(self) -> DataFrame:
        """Translated lexicon rows, one per kept line (terms may repeat)."""
        return resources.translate_lexicon(
            self.tables.foreign_lexicon_lines, self.tables.translation_lines, self.text.rules, self.text.vowels
        )

    @property
    def translated_terms(self) -> DataFrame:
        """Translated lexicon reduced to the lowest score per term.

        Its size is bounded by the foreign lexicon, so it is cached once per
        session and folder and shared by every job that looks stems up in it.
        """
        return self._memo("translated_terms", lambda: resources.lowest_score_per_term(self.translated_lexicon).cache())

    # corpora ---------------------------------------------------------------
    def corpus(self, *columns: str) -> DataFrame:
        """Deduplicated archive reviews with a message: ``review_id``, ``message`` and ``columns``.

        Without ``columns`` every archive column is kept.
        """
        return corpus.review_corpus(self.tables.review_archive, list(columns) if columns else None)

    def analysed_corpus(self, *columns: str) -> DataFrame:
        """The corpus (``review_id``, ``message`` and ``columns``) with its text analysed."""
        return corpus.analyse(self.corpus("message", *columns), self.text)

    def split_reviews(self, *columns: str) -> DataFrame:
        """Training and validation reviews (polar, non-empty messages): ``columns``, or ``message``, and the rating."""
        kept = self.tables.review_archive.where("message IS NOT NULL AND message != '' AND rating IN (1, 2, 4, 5)")
        polar = dataset.select_polar_reviews(corpus.dedupe_reviews(kept, columns=["rating", *(columns or ["message"])]))
        return dataset.stratified_split(polar, seed=self.seed)

    def training_reviews(self) -> DataFrame:
        return self.split_reviews().where("split = 'training'")


# Reference SQL (DuckDB) for the shared inputs of the jobs, used by the tests
# to check each job against an independent statement of what it returns.
# The views are inlined by DuckDB, so a statement only pays for what it uses.
SHARED_VIEWS_SQL = r"""
WITH
archive AS (SELECT DISTINCT * FROM review_archive),
corpus AS (SELECT * FROM archive WHERE message IS NOT NULL),
stoplist AS (
  SELECT coalesce(list(DISTINCT lower(word)), []) AS s FROM stop_words WHERE word IS NOT NULL AND word <> ''
),
rule_lines AS (
  SELECT line_no,
         regexp_extract(line, '^([а-я]+)\s==>\s([а-я]+)\s([0-9]+)$', 1) AS suffix,
         regexp_extract(line, '^([а-я]+)\s==>\s([а-я]+)\s([0-9]+)$', 2) AS replacement,
         regexp_extract(line, '^([а-я]+)\s==>\s([а-я]+)\s([0-9]+)$', 3) AS digits
  FROM stem_rule_lines
  WHERE regexp_matches(line, '^([а-я]+)\s==>\s([а-я]+)\s([0-9]+)$')
),
rules AS (
  SELECT suffix, arg_max(replacement, line_no) AS replacement,
         CAST(arg_max(digits, line_no) AS BIGINT) AS count, max(line_no) AS line_no
  FROM rule_lines WHERE TRY_CAST(digits AS HUGEINT) > 1 GROUP BY suffix
),
words AS (
  SELECT c.*, regexp_extract_all(lower(c.message), '[\p{L}\p{Nd}]+') AS words FROM corpus c
),
filtered AS (
  SELECT w.*, list_filter(w.words, lambda t: NOT list_contains(s.s, t)) AS filtered FROM words w, stoplist s
),
tokens AS (SELECT DISTINCT unnest(filtered) AS w FROM filtered),
token_cuts AS (
  SELECT w, unnest(range(length(regexp_extract(w, '^[^аъоуеиюя]*')) + 2, length(w))) AS i
  FROM tokens WHERE regexp_matches(w, '[аъоуеиюя]')
),
token_best AS (
  SELECT c.w, arg_min(substr(c.w, 1, c.i) || r.replacement, c.i) AS stem, arg_min(r.suffix, c.i) AS suffix
  FROM token_cuts c JOIN rules r ON substr(c.w, c.i + 1) = r.suffix GROUP BY c.w
),
stem_map AS (SELECT coalesce(map(list(w), list(stem)), map()) AS m FROM token_best),
stems AS (
  SELECT f.review_id, f.user_id, f.rating, f.business_id, f.message, f.words, f.filtered,
         list_transform(f.filtered, lambda t: coalesce(m.m[t], t)) AS stems
  FROM filtered f, stem_map m
),
terms AS (
  SELECT s.*, list_transform(range(1, len(s.stems)), lambda i: s.stems[i] || ' ' || s.stems[i + 1]) AS bigrams
  FROM stems s
),
polar AS (
  SELECT *, CASE WHEN rating IN (4, 5) THEN 'positive' ELSE 'negative' END AS stratum
  FROM archive WHERE message IS NOT NULL AND message <> '' AND rating IN (1, 2, 4, 5)
),
split_u AS (
  SELECT *, CAST(('0x' || substr(md5('42:' || CAST(review_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS u
  FROM polar
),
split AS (
  SELECT * FROM (
    SELECT *, CASE WHEN stratum = 'positive' THEN
                     CASE WHEN u < 0.4 THEN 'training' WHEN u < 0.6000000000000001 THEN 'validation' END
                   ELSE CASE WHEN u < 2.0 / 3.0 THEN 'training' ELSE 'validation' END END AS split
    FROM split_u) WHERE split IS NOT NULL
),
split_stems AS (
  SELECT p.review_id, p.rating, p.split, t.stems, list_concat(t.stems, t.bigrams) AS terms
  FROM split p JOIN terms t USING (review_id)
),
class_counts AS (
  SELECT term, count(*) FILTER (WHERE rating > 3) AS pos_count, count(*) FILTER (WHERE rating <= 3) AS neg_count
  FROM (SELECT rating, unnest(stems) AS term FROM split_stems WHERE split = 'training')
  GROUP BY term HAVING count(*) > 5
),
class_totals AS (
  SELECT CAST(sum(pos_count) AS DOUBLE) AS P, CAST(sum(neg_count) AS DOUBLE) AS N FROM class_counts
),
domain AS (
  SELECT c.term, c.pos_count, c.neg_count,
         (CASE WHEN c.pos_count = 0 THEN 0.0
               ELSE log2(c.pos_count * (t.P + t.N) / ((c.pos_count + c.neg_count) * t.P)) END)
       - (CASE WHEN c.neg_count = 0 THEN 0.0
               ELSE log2(c.neg_count * (t.P + t.N) / ((c.pos_count + c.neg_count) * t.N)) END) AS score
  FROM class_counts c, class_totals t
),
emo_lex AS (
  SELECT term, arg_max(score, line_no) AS score, max(line_no) AS line_no FROM (
    SELECT line_no, string_split(line, chr(9))[1] AS term,
           TRY_CAST(trim(string_split(line, chr(9))[2], ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) AS score,
           len(string_split(line, chr(9))) AS n
    FROM emoticon_lines) WHERE n >= 2 AND score IS NOT NULL GROUP BY term
),
foreign_lex AS (
  SELECT line_no, string_split(line, chr(9))[1] AS term,
         TRY_CAST(string_split(line, chr(9))[2] AS DOUBLE) AS score,
         string_split(line, chr(9))[3] AS extra1, string_split(line, chr(9))[4] AS extra2
  FROM foreign_lexicon_lines
),
translated_src AS (
  SELECT f.line_no, lower(t.line) AS w, f.score, f.extra1, f.extra2
  FROM foreign_lex f JOIN translation_lines t USING (line_no)
  WHERE NOT regexp_matches(t.line, '^\s*$')
),
translated_cuts AS (
  SELECT line_no, w, unnest(range(length(regexp_extract(w, '^[^аъоуеиюя]*')) + 2, length(w))) AS i
  FROM translated_src WHERE regexp_matches(w, '[аъоуеиюя]')
),
translated_best AS (
  SELECT c.line_no, arg_min(substr(c.w, 1, c.i) || r.replacement, c.i) AS stem
  FROM translated_cuts c JOIN rules r ON substr(c.w, c.i + 1) = r.suffix GROUP BY c.line_no
),
translated AS (
  SELECT s.line_no, coalesce(b.stem, s.w) AS term, s.score, s.extra1, s.extra2
  FROM translated_src s LEFT JOIN translated_best b USING (line_no)
),
translated_terms AS (SELECT term, min(score) AS score FROM translated WHERE score IS NOT NULL GROUP BY term),
business_category AS (
  SELECT business_id, min(lower(regexp_replace(category, '^\s+|\s+$', '', 'g'))) AS category
  FROM business_dump GROUP BY business_id
)
"""
