"""Secret detection: high-recall regexes find candidates and a random forest drops false positives.

Candidates are classified by length, character class transitions, dictionary word coverage, the
document's path and the surrounding words. Scanning uses only SQL functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.forest import Forest, fit_forest
from tillstream.llm.frames import doc_key, sample_by_hash, store, text_or_empty

CONTEXT_CHARS = 48

# A candidate is a value following a prefix, a private key header, or any long token. A prefix is
# an assignment to a credential-like name, or the username part of a URL.
_ASSIGNMENT_PATTERN = (
    r"(?i:passw(?:or)?d|pwd|secret|token|key|credential)[\w-]{0,24}+"
    r"""["']?[ \t]{0,4}(?:=>|:=|[=:])[ \t]{0,4}["']?"""
)
_URL_USER_PATTERN = r"://[^\s/:@]{1,64}+:"
_CANDIDATE_PATTERN = "|".join(
    [
        rf"""(?=[pstkcPSTKC]){_ASSIGNMENT_PATTERN}[^\s"'`,;]{{6,}}+""",
        rf"{_URL_USER_PATTERN}[^\s/@]{{3,}}+(?=@)",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----",
        rf"(?<![\w+/-])(?=[\w+/-]{{20}})(?![\w+/-]{{0,64}}?{_ASSIGNMENT_PATTERN})[\w+/-]++={{0,2}}",
    ]
)
# Keyword features, matched against a candidate's context and path.
_CREDENTIAL_WORDS = "passw|pwd|secret|token|key|credential|auth|bearer|://"
_HARMLESS_WORDS = r"sha\d|md5|hash|checksum|commit|digest|uuid|public|\bid\b|_id\b"
_EXAMPLE_WORDS = (
    "example|sample|dummy|fake|mock|placeholder|your|changeme|redacted|xxxx"
)
_EXAMPLE_PATHS = r"test|example|sample|fixture|docs?/|readme|\.lock"
_SETTINGS_PATHS = r"\.env|conf|settings|secret|credential|deploy"


@dataclass(frozen=True)
class SecretModel:
    """A random forest and its feature dictionary. Without a forest, every candidate scores 1."""

    dictionary: Sequence[str] = ()
    forest: Forest | None = None

    def judge(self, findings: DataFrame) -> DataFrame:
        """Add `score`, the fraction of trees that classify a finding as a secret."""
        if self.forest is None:
            return findings.withColumn("score", F.lit(1.0))
        # Use a generator: a projection would be inlined into every split of every tree.
        features = F.explode(F.array(_build_features(self.dictionary)))
        featurized = findings.withColumn("score", features)
        return featurized.withColumn("score", self.forest.vote_share("score"))


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract all candidate secrets, in the schema used for labelling findings.

    Each row has `doc_id`, the `value`, its `start` (zero-based character offset), the context
    `before` and `after` it (truncated at adjacent candidates), and `path_col` aliased as `path`.
    Duplicate rows are reported once.
    """
    text = text_or_empty()
    pattern = F.lit(_CANDIDATE_PATTERN)
    matched_docs = docs.select(
        doc_key().alias("key"),
        F.col(path_col).cast("string").alias("path"),
        text,
        F.explode(F.array(F.regexp_extract_all(text, pattern, 0))).alias("matches"),
    ).filter(F.size("matches") > 0)
    segments = F.arrays_zip("matches", "gaps", F.slice("gaps", 2, F.size("matches")))
    exploded = matched_docs.withColumn(
        "gaps", F.split("text", _CANDIDATE_PATTERN)
    ).select("key", "path", F.posexplode(segments).alias("number", "part"))
    match = F.col("part.matches")
    gap = F.col("part.gaps")
    prefix = F.regexp_extract(
        match, f"^(?:{_ASSIGNMENT_PATTERN}|{_URL_USER_PATTERN})", 0
    )
    cumulative_window = Window.partitionBy("key", "path").orderBy("number")
    return (
        exploded.filter(match.isNotNull())
        .select(
            "key",
            "path",
            "number",
            (F.length(gap) + F.length(match)).alias("advance"),
            F.substr(match, F.length(prefix) + 1).alias("value"),
            F.right(F.concat(gap, prefix), F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.col("part")["2"], F.lit(CONTEXT_CHARS)).alias("after"),
        )
        .distinct()
        .withColumn(
            "start", F.sum("advance").over(cumulative_window) - F.length("value")
        )
        .select("key.doc_id", "path", "start", "value", "before", "after")
    )


def fit_secret_model(
    findings: DataFrame, max_examples: int = 20_000, dictionary_size: int = 2000
) -> SecretModel:
    """Train a model on up to `max_examples` labelled findings, sampled by hash.

    `findings` has `value`, `before`, `after`, `path` and the label `is_secret`; unlabelled rows are
    ignored. The dictionary holds the most frequent words in the examples' context. Unless both
    classes are present, training is skipped and the model accepts every candidate.
    """
    columns = [
        "value",
        "before",
        "after",
        "path",
        F.col("is_secret").cast("int").alias("label"),
    ]
    examples = findings.select(*columns).filter("label in (0, 1)")
    examples = store(
        sample_by_hash(examples, max_examples, F.xxhash64(*examples.columns))
    )
    if examples.select("label").distinct().count() < 2:
        return SecretModel()
    context = F.lower(F.concat_ws(" ", "before", "after"))
    words = F.explode(F.regexp_extract_all(context, F.lit(r"\b[a-z]{3,8}\b"), 0)).alias(
        "word"
    )
    word_counts = (
        examples.select(words).groupBy("word").count().orderBy(F.desc("count"), "word")
    )
    dictionary = [row.word for row in word_counts.take(dictionary_size)]
    featurized = store(
        examples.select(_build_features(dictionary).alias("features"), "label")
    )
    return SecretModel(dictionary, fit_forest(featurized))


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Return each secret's `doc_id`, `path`, `start`, `length`, `score` and SHA-256 `digest`.

    The secret itself is left out of the result. Null or empty texts yield no rows, a null path is
    scored as an empty one, `min_score` is inclusive, and duplicate rows are reported once.
    """
    scored = model.judge(find_candidates(docs, path_col)).select(
        "doc_id",
        "path",
        "start",
        F.length("value").alias("length"),
        F.explode(F.array("score")).alias("score"),
        F.sha2("value", 256).alias("digest"),
    )
    return scored.filter(F.col("score") >= min_score)


def _build_features(dictionary: Sequence[str]) -> Column:
    value, before, after, path = (
        F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def has_keyword(text: Column, pattern: str) -> Column:
        return F.lower(text).rlike(pattern)

    left_context = F.right(before, F.lit(CONTEXT_CHARS // 2))
    features = [
        length,
        *map(match_ratio, ("[0-9]", "[A-Z]", "[a-z]", "[0-9a-fA-F]", "[^A-Za-z0-9]")),
        match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        match_ratio("(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])"),
        match_ratio(r"(.)(?=\1)"),
        _count_dictionary_chars(dictionary) / length,
        has_keyword(path, _EXAMPLE_PATHS),
        has_keyword(path, _SETTINGS_PATHS),
        has_keyword(left_context, _CREDENTIAL_WORDS),
        has_keyword(left_context, _HARMLESS_WORDS),
        has_keyword(F.concat_ws(" ", left_context, value, after), _EXAMPLE_WORDS),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _count_dictionary_chars(dictionary: Sequence[str]) -> Column:
    """Count the characters of `value` covered by a dictionary word of three to eight letters."""
    words_sql = (
        ", ".join(f"'{word}'" for word in dictionary if word.isalpha()) or "null"
    )
    lookaheads_sql = (
        "regexp_extract_all(lower(coalesce(value, '')), '(?s)(?=([a-z]{0,8})).', 1)"
    )
    is_word_sql = (
        f"n -> n <= length(letters) and substring(letters, 1, n) in ({words_sql})"
    )
    longest_match_sql = (
        f"letters -> array_max(filter(array(3, 4, 5, 6, 7, 8), {is_word_sql}))"
    )
    return F.expr(f"""aggregate(
            transform({lookaheads_sql}, {longest_match_sql}),
            named_struct('reach', 0, 'covered', 0),
            (state, word) -> named_struct(
                'reach', greatest(state.reach - 1, word),
                'covered', state.covered + int(greatest(state.reach - 1, word) > 0)),
            state -> state.covered)""")
