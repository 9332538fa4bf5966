"""License detection for every file in a directory tree.

Candidate passages are matched against license templates by the cosine similarity of sparse TF-IDF
vectors over word unigrams and bigrams. A file that declares no license inherits from the license
file in its nearest ancestor directory. Only built-in DataFrame functions and joins are used.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelmart.llm.exchange import prepare_lookup_table, materialize
from fuelmart.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES

_LICENSE_KEYWORD_PATTERN = "licen[cs]|copyright|rights reserved|public domain|permission |redistribut|cc[ -]by|cc0"
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w-]*)?(\.(txt|md|rst|lesser))?$"
)
_SENTENCE_END_PATTERN = r"\n|(?<=\.)\s"
_COMMENT_BLOCK_PATTERN = (
    r"(?m)(?:^[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?+)++"
    r"|/\*(?:[^*]++|\*(?!/))*+"
    r"|<!--(?:[^-]++|-(?!->))*+"
)
_WORD_PATTERN = r"\d+(?:\.\d+)?|[\p{L}\d]+"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect the license that applies to each input row of `doc_id`, `path` and `text`.

    Returns `doc_id`, `path`, `license`, its cosine `similarity`, `origin` (`own`, `inherited` or
    `none`) and `stated_in`, the path of the declaring file. A null or empty text declares no
    license, and a file with a null path inherits none. Rows with the same ID and path get the
    same result.

    If several templates match, a license grant takes precedence over "all rights reserved", which
    often appears alongside one. Remaining ties go to the highest similarity, then to the last
    license name in alphabetical order.
    """
    file_key = F.struct("doc_id", "path").alias("file")
    files = files.select(file_key, F.col("text").cast("string"))
    declared = materialize(
        _match_declared_licenses(files, templates, min_similarity), "stated-licenses"
    )
    file_dirs = files.select(
        "file", _parent_directory(F.col("file.path")).alias("directory")
    )
    inherited = _find_nearest_ancestor_licenses(
        file_dirs.select("directory").distinct(), declared
    )
    joined = file_dirs.join(
        prepare_lookup_table(inherited, "inherited-licenses"), "directory", "left"
    )
    joined = joined.join(declared, "file", "left")
    origin = F.when(F.col("own").isNotNull(), "own").when(
        F.col("nearest").isNotNull(), "inherited"
    )
    resolved = F.coalesce("own", "nearest")
    return joined.select(
        "file.*",
        resolved["license"].alias("license"),
        resolved["similarity"].alias("similarity"),
        origin.otherwise("none").alias("origin"),
        resolved["stated_in"].alias("stated_in"),
    )


def _extract_candidate_passages(files: DataFrame) -> DataFrame:
    """Extract the passages that contain a license keyword.

    Passages are comment blocks and sentences, plus the full text and paragraphs of license files.
    """
    text = F.lower("text")
    is_license_file = F.col("file.path").rlike(_LICENSE_FILE_PATTERN)
    empty_array = F.array().cast("array<string>")
    license_sections = F.when(
        is_license_file, F.array_append(F.split(text, r"\n\s*\n"), text)
    )
    comments = F.regexp_extract_all(text, F.lit(_COMMENT_BLOCK_PATTERN), 0)
    segments = F.concat(
        license_sections.otherwise(empty_array),
        comments,
        F.split(text, _SENTENCE_END_PATTERN),
    )
    passages = F.array_distinct(
        F.filter(segments, lambda segment: segment.rlike(_LICENSE_KEYWORD_PATTERN))
    )
    exploded = F.posexplode(passages).alias("part", "text")
    return files.filter(text.rlike(_LICENSE_KEYWORD_PATTERN)).select("file", exploded)


def _compute_term_frequencies(passages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sublinear term frequency `tf` of each word unigram and bigram."""
    tokenized = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0).alias(
        "words"
    )
    words = F.col("words")
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    term = F.explode(F.concat(words, F.array_compact(bigrams))).alias("term")
    terms = passages.select(*keys, tokenized).select(*keys, term)
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_template_vectors(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each `term` with its `idf` across licenses and its normalized weight per template."""
    texts = [(name, text) for name, variants in templates.items() for text in variants]
    rows = [(name, template_id, text) for template_id, (name, text) in enumerate(texts)]
    templates_df = spark.createDataFrame(
        rows, "license string, template int, text string"
    ).coalesce(1)
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    weight = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return (
        _compute_term_frequencies(templates_df, ["license", "template"])
        .withColumn("idf", _idf(doc_freq, len(templates)))
        .withColumn("weight", weight / norm)
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("license", "template", "weight")).alias("templates")
        )
    )


def _idf(doc_freq: Column, n_licenses: int) -> Column:
    return F.log1p(n_licenses / doc_freq)


def _match_declared_licenses(
    files: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Return each `file` that declares a license, with its best template match as `own`."""
    vocabulary = prepare_lookup_table(
        _build_template_vectors(files.sparkSession, templates), "license-terms"
    )
    terms = _compute_term_frequencies(
        _extract_candidate_passages(files), ["file", "part"]
    ).join(vocabulary, "term", "left")
    # Out-of-vocabulary terms, such as author names, are weighted as if a few licenses had them.
    idf = F.coalesce("idf", _idf(F.lit(3), len(templates)))
    terms = terms.withColumn("value", F.col("tf") * idf)
    matched_term = F.when(F.col("templates").isNotNull(), F.struct("term", "value"))
    vectors = terms.groupBy("file", "part").agg(
        F.sqrt(F.sum(F.col("value") ** 2)).alias("length"),
        F.collect_list(matched_term).alias("overlap"),
    )
    shared_terms = vectors.select("file", "part", "length", F.inline("overlap")).join(
        vocabulary, "term"
    )
    normalized_weight = (F.col("value") / F.col("length")).alias("share")
    similarities = (
        shared_terms.select("file", "part", normalized_weight, F.inline("templates"))
        .groupBy("file", "part", "license", "template")
        .agg(F.round(F.sum(F.col("share") * F.col("weight")), 9).alias("similarity"))
    )
    grants_rights = (F.col("license") != ALL_RIGHTS_RESERVED).alias("grants")
    match = F.struct(
        grants_rights, "similarity", "license", F.col("file.path").alias("stated_in")
    )
    above_threshold = similarities.filter(F.col("similarity") >= min_similarity)
    return above_threshold.groupBy("file").agg(F.max(match).alias("own"))


def _parent_directory(path: Column) -> Column:
    """Return the parent directory without empty or `.` segments; the root is an empty string."""
    segments = F.split(F.regexp_replace(path, "[^/]*$", ""), "/")
    return F.array_join(F.filter(segments, lambda segment: ~segment.isin("", ".")), "/")


def _find_nearest_ancestor_licenses(
    directories: DataFrame, declared: DataFrame
) -> DataFrame:
    """Return each `directory` with a license file in or above it, and the `nearest` file's match."""
    licensed_dirs = (
        declared.filter(F.col("file.path").rlike(_LICENSE_FILE_PATTERN))
        .groupBy(_parent_directory(F.col("file.path")).alias("ancestor"))
        .agg(F.max("own").alias("own"))
    )
    segments = F.split("directory", "/")
    depths = F.sequence(F.lit(0), F.size(segments))
    ancestor_paths = F.transform(
        depths, lambda depth: F.array_join(F.slice(segments, 1, depth), "/")
    )
    exploded = F.posexplode(ancestor_paths).alias("depth", "ancestor")
    ancestors = directories.dropna().select("directory", exploded)
    licensed_ancestors = ancestors.join(
        prepare_lookup_table(licensed_dirs, "licensed-directories"), "ancestor"
    )
    return licensed_ancestors.groupBy("directory").agg(
        F.max_by("own", "depth").alias("nearest")
    )
