"""Detect each file's licence from its own text, or inherit it from an ancestor directory.

A file's full text, header comment, paragraphs, lines and sentences are matched against licence
templates by cosine similarity of sparse TF-IDF vectors. A file that declares no licence inherits
from the nearest ancestor directory that contains a licence file.

Text is processed only with built-in Spark functions and joins. Identical passages, such as a header
shared by a million files, are scored once, and prefiltering never drops a possible match.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    explode_outer,
    flatten,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    max_by,
    min_by,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from fundspark.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_FAMILIES,
    TEMPLATES,
)
from fundspark.operators.joins import salted_join
from fundspark.operators.rows import evaluate_once, union_all
from fundspark.sources.folders import materialize

# Licence ID assigned to a licence file that matches no template.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser|lib))?$"
)
_CODE_LINE_PATTERN = r"(?m)^[ \t]*+[^\s#/*;%!<-]"
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#/*;%!-]*+\n"
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s[\s#/*;%!-]*+(?=\p{Lu})"
_WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.\p{N}++)?"
_FILE_KEY_COLUMNS = ["doc_id", "repository", "path"]

# Templates with at most this many distinct terms are notices. Their rare terms identify a licence.
_NOTICE_TERMS = 40
# Terms not in any notice get the minimum IDF, so boilerplate doesn't outweigh the licence name. The
# upper bound stops a single rare word from matching as a full name.
_MIN_IDF, _MAX_IDF = 0.5, 1.5

Templates = Sequence[tuple[str, str]]


def _file_key() -> Column:
    return struct(*_FILE_KEY_COLUMNS)


def _extract_words(text: Column) -> Column:
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(_WORD_PATTERN), 0)


def _extract_candidate_passages(text: Column, keywords: Sequence[str]) -> Column:
    """Extract distinct passages that could be licence notices, or null if no keyword occurs."""
    literals = [lit(keyword) for keyword in keywords]

    def has_keyword(passage: Column) -> Column:
        return exists(_extract_words(passage), lambda word: word.isin(literals))

    def filter_by_keyword(passages: Column) -> Column:
        return F.filter(passages, has_keyword)

    def split_paragraph(paragraph: Column) -> Column:
        separators = ["\n", _SENTENCE_BREAK_PATTERN, f"{_SENTENCE_BREAK_PATTERN}|\n"]
        segments = array_distinct(
            concat(*(split(paragraph, sep) for sep in separators))
        )
        return array_append(filter_by_keyword(segments), paragraph)

    header = filter_by_keyword(F.slice(split(text, _CODE_LINE_PATTERN, 2), 1, 1))
    passages = flatten(
        transform(
            filter_by_keyword(split(text, _PARAGRAPH_BREAK_PATTERN)), split_paragraph
        )
    )
    return when(has_keyword(text), array_union(array_append(header, text), passages))


def _compute_term_frequencies(texts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute the log-scaled frequency `tf` of each unigram and bigram `term` in `text`."""
    # Drop stop words, whose bigrams would double-count a single word such as "MIT".
    words = F.filter(
        _extract_words(col("text")), lambda word: ~word.isin("a", "an", "of", "the")
    )
    tokenized = evaluate_once(texts, words=words)
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda left, right: concat(left, lit(" "), right)
    )
    terms = tokenized.select(
        *key_cols, explode(concat("words", array_compact(bigrams))).alias("term")
    )
    return terms.groupBy(*key_cols, "term").agg((1 + log(count("*"))).alias("tf"))


def _build_template_index(spark: SparkSession, templates: Templates) -> DataFrame:
    """Build an inverted index of each term's `idf` and L2-normalized weights (`postings`)."""
    licenses, texts = zip(*templates)
    templates_df = spark.createDataFrame(
        pa.table(
            {"template": range(len(templates)), "license": licenses, "text": texts}
        )
    )
    # The templates fit in memory, so index them in a single partition to avoid shuffles.
    terms = _compute_term_frequencies(templates_df.coalesce(1), ["template", "license"])
    term_window = Window.partitionBy("term")
    template_window = Window.partitionBy("template")
    flagged = terms.withColumn(
        "in_notice", count("*").over(template_window) <= _NOTICE_TERMS
    )
    # Document frequency counts licences, since each licence has many templates.
    doc_freq = size(collect_set("license").over(term_window))
    capped_idf = least(log((len(set(licenses)) + 1) / (doc_freq + 0.5)), lit(_MAX_IDF))
    idf = greatest(
        when(F.max("in_notice").over(term_window), capped_idf), lit(_MIN_IDF)
    )
    weighted = flagged.withColumn("idf", idf).withColumn(
        "weight", col("tf") * col("idf")
    )
    norm = sqrt(F.sum(col("weight") ** 2).over(template_window))
    normalized = weighted.withColumn("template_weight", col("weight") / norm)
    postings = collect_list(struct("template", "license", "template_weight"))
    return normalized.groupBy("term", "idf").agg(postings.alias("postings"))


def _select_prefilter_keywords(
    files: DataFrame, index: DataFrame, min_score: float
) -> list[str]:
    """Select keywords such that any passage reaching `min_score` contains at least one.

    Cosine similarity is bounded by the norm of the template vector restricted to the terms it
    shares with the passage. Words are greedily excluded while the terms made only of excluded words
    keep that norm below `min_score` for every template. The remaining words are the keywords. Any
    order is correct, but starting with the most frequent words in `files` leaves the fewest
    passages to score.
    """
    terms_by_word = defaultdict(list)
    for term, postings in index.select("term", "postings").collect():
        words = set(term.split(" "))
        for word in words:
            terms_by_word[word].append((words, postings))
    corpus_words = files.select(explode(_extract_words(col("text"))).alias("word"))
    word_counts = dict(
        corpus_words.filter(col("word").isin(*terms_by_word))
        .groupBy("word")
        .count()
        .collect()
    )

    # Allow for rounding, which can lift a score that is just below the threshold.
    max_sq_norm = max(min_score - 1e-9, 0) ** 2
    excluded, sq_norms = set(), Counter()
    for word in sorted(terms_by_word, key=lambda w: (-word_counts.get(w, 0), w)):
        excluded.add(word)
        deltas = Counter()
        for words, postings in terms_by_word[word]:
            if words <= excluded:
                deltas.update({p.template: p.template_weight**2 for p in postings})
        if all(
            sq_norms[template] + delta < max_sq_norm
            for template, delta in deltas.items()
        ):
            sq_norms.update(deltas)
        else:
            excluded.remove(word)
    return sorted(terms_by_word.keys() - excluded)


def _best_match(
    *columns: str, vague: Sequence[str] = tuple(LICENSE_FAMILIES)
) -> Column:
    """Return an aggregate expression that selects `columns` from the best match.

    Specific licences rank first, then those in `vague`, then all-rights-reserved and unrecognised
    ones. Ties are broken by highest score, then by name.
    """
    grants_no_rights = col("license").isin(ALL_RIGHTS_RESERVED, UNRECOGNISED)
    sort_key = struct(
        grants_no_rights, col("license").isin(list(vague)), -col("score"), *columns
    )
    return min_by(struct(*columns), when(col("license").isNotNull(), sort_key)).alias(
        "best"
    )


def _match_passages(
    passages: DataFrame, index: DataFrame, min_score: float
) -> DataFrame:
    """Return the best `license` per passage `digest` whose cosine `score` reaches `min_score`."""
    terms = _compute_term_frequencies(passages.dropDuplicates(["digest"]), ["digest"])
    # Out-of-vocabulary terms identify no licence, and slightly lower every score.
    weight = col("tf") * coalesce("idf", lit(_MIN_IDF))
    # The index size depends only on the templates, so broadcast it to avoid shuffling the terms.
    indexed = terms.join(broadcast(index), "term", "left")
    weighted = indexed.withColumn("weight", weight)
    # The collected list is bounded by the template vocabulary, regardless of passage length.
    known_term = when(col("idf").isNotNull(), struct("weight", "postings"))
    vectors = weighted.groupBy("digest").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length"),
        sqrt(F.sum(known_term["weight"] ** 2)).alias("known_length"),
        collect_list(known_term).alias("known"),
    )
    # The ratio of the in-vocabulary norm to the full norm is an upper bound on cosine similarity.
    candidates = vectors.filter(
        F.round(col("known_length") / col("length"), 9) >= min_score
    )
    weight_pairs = candidates.select("digest", "length", inline("known")).select(
        "digest", (col("weight") / col("length")).alias("weight"), inline("postings")
    )
    cosine = F.round(F.sum(col("weight") * col("template_weight")), 9)
    scored = weight_pairs.groupBy("digest", "template", "license").agg(
        cosine.alias("score")
    )
    matches = scored.filter(col("score") >= min_score).groupBy("digest")
    return matches.agg(_best_match("license", "score", vague=())).select(
        "digest", "best.*"
    )


def detect_declared_licenses(
    files: DataFrame,
    *,
    templates: Templates = TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Return each file's declared `license` and cosine similarity `score`, or null if it has none.

    `templates` holds `(licence ID, template text)` pairs.
    """
    if not templates or not all(any(map(str.isalnum, text)) for _, text in templates):
        raise ValueError("There must be templates, and each must contain a word")
    index = materialize(_build_template_index(files.sparkSession, templates))
    keywords = _select_prefilter_keywords(files, index, min_score)
    is_license_file = col("path").rlike(_LICENSE_FILE_PATTERN)
    passage = explode_outer(_extract_candidate_passages(col("text"), keywords))
    exploded = files.select(*_FILE_KEY_COLUMNS, passage.alias("text"))
    exploded = materialize(exploded.withColumn("digest", unhex(sha2("text", 256))))

    passages = exploded.filter(col("digest").isNotNull())
    matches = materialize(
        _match_passages(passages.select("digest", "text"), index, min_score)
    )
    file_matches = salted_join(
        passages.drop("text"), matches, ["digest"], spread_by=_file_key()
    )
    best_matches = (
        union_all(exploded.select(*_FILE_KEY_COLUMNS), file_matches)
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(_best_match("license", "score"))
    )
    license_id = coalesce("best.license", when(is_license_file, UNRECOGNISED))
    return best_matches.select(
        *_FILE_KEY_COLUMNS, license_id.alias("license"), "best.score"
    )


def inherit_licenses(declared: DataFrame) -> DataFrame:
    """Fill in null licences from `detect_declared_licenses` using the nearest licence file.

    Looks for a file such as LICENSE or COPYING in the same directory or an ancestor, within the
    same repository. If a directory has several, the best match is used.
    """
    path_parts = array_remove(
        array_remove(split(coalesce("path", lit("")), "/"), ""), "."
    )
    with_directory = declared.withColumns(
        {
            "tree": array("repository"),
            "directory": F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))),
        }
    )
    directory_licenses = (
        with_directory.filter(col("path").rlike(_LICENSE_FILE_PATTERN))
        .groupBy("tree", col("directory").alias("ancestor"))
        .agg(_best_match("license", "score", "path"))
    )
    depth = explode(sequence(lit(0), size("directory"))).alias("depth")
    ancestors = (
        with_directory.select("tree", "directory")
        .distinct()
        .select("*", depth)
        .withColumn("ancestor", F.slice("directory", 1, col("depth")))
    )
    nearest_licenses = (
        salted_join(
            ancestors, directory_licenses, ["tree", "ancestor"], spread_by="directory"
        )
        .groupBy("tree", "directory")
        .agg(max_by("best", "depth").alias("inherited"))
    )
    files = salted_join(
        with_directory,
        nearest_licenses,
        ["tree", "directory"],
        "left",
        spread_by=_file_key(),
    )

    is_declared = col("license").isNotNull()
    resolved = when(is_declared, struct("license", "score", "path")).otherwise(
        col("inherited")
    )
    return files.select(
        *_FILE_KEY_COLUMNS,
        resolved["license"].alias("license"),
        resolved["score"].alias("score"),
        (~is_declared & col("inherited").isNotNull()).alias("is_inherited"),
        resolved["path"].alias("stated_in"),
    )


def scan_licenses(
    files: DataFrame,
    *,
    templates: Templates = TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Resolve the licence of each `(doc_id, repository, path, text)` row, ignoring other columns.

    Returns one row per distinct `doc_id`, `repository` and `path` (null-safe), with the best match
    across its texts: `license` (null if none is found), `score`, `is_inherited` and `stated_in`,
    the path of the declaring file. Ties are broken by licence name. Null or empty text declares no
    licence, and a null path is treated as being in the repository root. A licence file that matches
    no template gets NOASSERTION, which is inherited like any other licence.
    """
    declared = detect_declared_licenses(files, templates=templates, min_score=min_score)
    return inherit_licenses(materialize(declared))
