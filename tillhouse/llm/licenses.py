"""License detection for every file in a directory tree, using only built-in Spark functions.

Headers and license files are matched to templates by the cosine similarity of sparse TF-IDF
vectors. A file without its own notice inherits from the nearest enclosing folder that contains a
license file.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    expr,
    inline,
    lit,
    ln,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring,
    substring_index,
    transform,
    try_divide,
    unhex,
    when,
)

from tillhouse.llm.license_templates import (
    NEGATIVE_TEMPLATES,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
)
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

MIN_COSINE = 0.7
# Assigned to license files that match no template. It still overrides licenses in parent folders.
UNRECOGNISED_LICENSE = "NOASSERTION"

# File prefixes are sampled to find common terms. The sample affects performance, never results.
_SAMPLE_FILES = 1_000
_SAMPLE_CHARACTERS = 2_000
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[^/]*|\.(txt|md|rst|lesser|lib))?$"
)
# Paragraphs are separated by a line containing only whitespace and comment markers.
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#*/;=-]*+\n"
_SENTENCE_BREAK_PATTERN = r"\n|\. +(?=\p{Lu})"
# Matches words and version numbers.
_TERM_PATTERN = r"\p{L}++|[0-9]++(?:\.[0-9]++)?"

Templates = Sequence[tuple[str | None, str]]


def scan_licenses(
    files: DataFrame,
    templates: Templates = TEMPLATES + NEGATIVE_TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect the license of each file.

    ``files`` must have ``doc_id``, a slash-separated ``path`` and ``text``. ``templates`` contains
    (license, text) pairs.

    Returns ``doc_id``, ``path``, ``license``, ``cosine``, ``origin`` and ``found_in`` for each row.
    ``origin`` is ``own`` or ``inherited``, and ``found_in`` is the path of the file the license was
    detected in. The last four columns are null for a file without a license. A null or empty text
    has no notice, and a file with a null path neither inherits nor propagates a license.

    Each text is compared in full, by paragraph and by sentence. Only passages that cannot reach
    ``min_cosine`` are skipped. The highest cosine similarity is selected, with ties broken by
    license name and then path, but any grant takes precedence over a reservation of rights. A
    passage is ignored if its nearest template has a null license.
    """
    index = materialize(_build_template_index(files.sparkSession, templates))
    headers = materialize(_match_file_headers(files, index, min_cosine))
    passages = headers.select("row_no", explode("passages").alias("passage"))
    passages = passages.withColumn("digest", unhex(md5("passage")))
    distinct_passages = passages.select("digest", "passage").distinct()
    matches = materialize(
        _find_best_templates(distinct_passages, index, templates, min_cosine)
    )
    matched_passages = lookup(
        passages.drop("passage"), matches, "digest", "inner", spread_by=["row_no"]
    )
    best_matches = matched_passages.groupBy("row_no").agg(F.min("match").alias("match"))

    fallback_match = when(
        col("is_license_file"),
        _build_match_struct(lit(UNRECOGNISED_LICENSE), lit(None)),
    )
    file_matches = headers.drop("passages").join(
        best_matches.hint("merge"), "row_no", "left"
    )
    file_matches = materialize(
        file_matches.withColumn("match", coalesce("match", fallback_match))
    )
    with_inherited = lookup(
        file_matches,
        _find_nearest_license_files(file_matches),
        "folder",
        spread_by=["row_no"],
    )
    return with_inherited.selectExpr(
        "doc_id",
        "path",
        "coalesce(match, above.match).license AS license",
        "-coalesce(match, above.match).distance AS cosine",
        "CASE WHEN match IS NOT NULL THEN 'own' WHEN above IS NOT NULL THEN 'inherited' END origin",
        "IF(match IS NOT NULL, path, above.path) AS found_in",
    )


def _cues(files: DataFrame, index: DataFrame, min_cosine: float) -> list[str]:
    """Return prefilter terms. A passage needs at least one to reach ``min_cosine`` on any template.

    Cosine similarity is bounded by the norm of the template's weights on the shared terms. Each
    template can therefore skip its most common terms while their norm stays below ``min_cosine``.
    The remaining terms are the cues.
    """
    sample_terms = files.select(
        _extract_terms(substring("text", 1, _SAMPLE_CHARACTERS))
    )
    term_counts = Counter(
        term for (terms,) in sample_terms.take(_SAMPLE_FILES) for term in terms or ()
    )
    postings = index.select("term", inline("postings")).collect()
    cues, skipped_sq_norms = set(), Counter()
    for term, template, weight in sorted(
        postings, key=lambda p: (-term_counts[p.term], p.weight, p.term)
    ):
        if round((skipped_sq_norms[template] + weight**2) ** 0.5, 9) < min_cosine:
            skipped_sq_norms[template] += weight**2
        else:
            cues.add(term)
    return sorted(cues | {f"{cue}.0" for cue in cues if cue.isdigit()})


def _cosine_bound(text: Column, vocabulary: Sequence[str]) -> Column:
    """Return an upper bound on the cosine similarity between the text and any template.

    The similarity cannot exceed the norm of the text's weights on in-vocabulary terms. That norm is
    largest when those terms are equally frequent and every other term occurs once.
    """

    def compute_bound(terms: Column, known_terms: Column) -> Column:
        num_known = size(array_distinct(known_terms))
        sq_norm = num_known * (1 + ln(try_divide(size(known_terms), num_known))) ** 2
        return F.round(
            sqrt(sq_norm / (sq_norm + size(array_distinct(terms)) - num_known)), 9
        )

    def compute_bound_array(terms: Column) -> Column:
        known_terms = F.filter(terms, lambda term: term.isin(*vocabulary))
        return transform(
            array(known_terms), lambda known_terms: compute_bound(terms, known_terms)
        )

    # Wrap each term list in a single-element array so that Spark evaluates it only once.
    return transform(
        array(transform(_extract_terms(text), _normalize_version)), compute_bound_array
    )[0][0]


def _match_file_headers(
    files: DataFrame, index: DataFrame, min_cosine: float
) -> DataFrame:
    """Extract candidate passages and path metadata in a single pass over the texts.

    ``folder`` has the form ``/a/b``, and is an empty string for the root.
    """
    cues = _cues(files, index, min_cosine)
    vocabulary = [term for (term,) in index.select("term").collect()]

    def has_cue(text: Column) -> Column:
        return exists(_extract_terms(text), lambda term: term.isin(*cues))

    def is_candidate(text: Column) -> Column:
        return has_cue(text) & (_cosine_bound(text, vocabulary) >= min_cosine)

    text = col("text")
    is_license_file = col("path").rlike(_LICENSE_FILE_PATTERN).eqNullSafe(True)
    paragraphs = split(text, _PARAGRAPH_BREAK_PATTERN)
    sentences = split(text, _SENTENCE_BREAK_PATTERN)
    passages = concat(array(text), paragraphs, sentences)
    normalized_path = regexp_replace(concat(lit("/"), "path"), r"/\.?(?=/)", "")
    return files.select(
        monotonically_increasing_id().alias("row_no"),
        "doc_id",
        "path",
        regexp_replace(normalized_path, r"/[^/]*+\z", "").alias("folder"),
        is_license_file.alias("is_license_file"),
        when(has_cue(text), F.filter(array_distinct(passages), is_candidate)).alias(
            "passages"
        ),
    )


def _build_match_struct(license: Column, cosine: Column) -> Column:
    """Build a match struct that sorts the preferred match first."""
    priority = (
        when(license == UNRECOGNISED_LICENSE, 2)
        .when(license == ALL_RIGHTS_RESERVED, 1)
        .otherwise(0)
    )
    distance = -F.round(cosine.cast("double"), 9)
    return struct(
        priority.alias("kind"), distance.alias("distance"), license.alias("license")
    )


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _normalize_version(term: Column) -> Column:
    return when(term.endswith(".0"), substring_index(term, ".", 1)).otherwise(term)


def _compute_term_frequencies(df: DataFrame, text: str, *key: str) -> DataFrame:
    """Compute each text's sublinear term frequencies as ``tf``, treating version 2.0 as 2."""
    exploded = df.select(*key, explode(_extract_terms(col(text))).alias("term"))
    grouped = exploded.groupBy(*key, _normalize_version(col("term")).alias("term"))
    return grouped.agg(expr("1 + ln(count(*)) AS tf"))


def _build_template_index(spark: SparkSession, templates: Templates) -> DataFrame:
    """Build an inverted index of ``term``, ``idf`` and ``postings`` with L2-normalized weights."""
    template_texts = lit([text for _, text in templates]).cast("array<string>")
    texts = spark.range(1, numPartitions=1).select(
        posexplode(template_texts).alias("template", "text")
    )
    doc_freq = count("*").over(Window.partitionBy("term"))
    terms = _compute_term_frequencies(texts, "text", "template")
    terms = terms.withColumn("idf", _idf(doc_freq, len(templates)))
    normalized = terms.withColumn("weight", _normalized_tfidf("template"))
    postings = collect_list(struct("template", "weight")).alias("postings")
    return normalized.groupBy("term", "idf").agg(postings)


def _idf(doc_freq: Column, templates: int) -> Column:
    return 1 + ln((1 + templates) / (1 + doc_freq))


def _normalized_tfidf(id_col: str) -> Column:
    weight = col("tf") * col("idf")
    return weight / sqrt(F.sum(weight * weight).over(Window.partitionBy(id_col)))


def _find_best_templates(
    passages: DataFrame, index: DataFrame, templates: Templates, min_cosine: float
) -> DataFrame:
    """Return the best ``match`` per passage ``digest``, joining to templates on shared terms only.

    IDF is computed from the templates, so a file's result doesn't depend on other files. The index
    is broadcast, since its size depends only on the caller's list of templates.
    """
    terms = _compute_term_frequencies(
        passages.repartition("digest"), "passage", "digest"
    )
    terms = terms.join(broadcast(index), "term", "left")
    terms = terms.withColumn("idf", coalesce("idf", _idf(lit(0), len(templates))))
    normalized = terms.withColumn("own", _normalized_tfidf("digest"))
    cosines = normalized.select("digest", "own", inline("postings")).groupBy(
        "digest", "template"
    )
    cosines = cosines.agg(expr("sum(own * weight) AS cosine"))
    license_ids = lit([license for license, _ in templates]).cast("array<string>")
    license = license_ids[col("template")]
    match = F.min(
        when(license.isNotNull(), _build_match_struct(license, col("cosine")))
    )
    is_notice = max_by(license, struct(F.round("cosine", 9), license)).isNotNull()
    above_threshold = cosines.filter(F.round("cosine", 9) >= min_cosine)
    return (
        above_threshold.groupBy("digest")
        .agg(when(is_notice, match).alias("match"))
        .dropna()
    )


def _find_nearest_license_files(file_matches: DataFrame) -> DataFrame:
    """Find the nearest license file in each ``folder`` or its ancestors.

    The file's match and path are returned in the ``above`` struct.
    """
    folder_licenses = file_matches.filter("is_license_file").groupBy(
        col("folder").alias("ancestor")
    )
    folder_licenses = materialize(
        folder_licenses.agg(expr("min(struct(match, path)) AS above"))
    )
    folders = file_matches.select("folder").dropna().distinct()
    depths = folders.selectExpr(
        "folder", "explode(sequence(1, size(split(folder, '/')))) AS depth"
    )
    ancestors = depths.withColumn(
        "ancestor", expr("substring_index(folder, '/', depth)")
    )
    licensed_ancestors = lookup(
        ancestors, folder_licenses, "ancestor", "inner", spread_by=["folder"]
    )
    return materialize(
        licensed_ancestors.groupBy("folder").agg(expr("max_by(above, depth) AS above"))
    )
