"""Helpers for building small synthetic corpora."""

import random
import unicodedata

import pyarrow as pa

# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = [
    *"_salt anchor block draw fingerprint first group key label license record row".split(),
    *"score seeds size spans version words".split(),
    "a.b",
]


def prose(seed, num_words, vocab_size=5000):
    """Generate `num_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(text, seed, num_edits=1):
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def extract_reference_terms(text):
    """Split text into normalized terms with a character-by-character reference tokenizer."""

    def normalize_char(char):
        if unicodedata.name(char, "").startswith("CJK UNIFIED"):
            return f" {char} "
        return char if unicodedata.category(char)[0] in "LMN" else " "

    return "".join(
        map(normalize_char, unicodedata.normalize("NFKC", text).casefold())
    ).split()


def make_df(spark, rows, **types):
    """Create a DataFrame with the given Arrow column types, plus `CONFLICTING_COLUMNS`."""
    rows = list(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(types)}
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, ["mine"] * len(rows))
    schema = pa.schema(types | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))
    return spark.createDataFrame(pa.table(columns | extra_columns, schema))


def make_documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def assert_extra_columns_preserved(df):
    table = df.toArrow()
    assert all(set(table[name].to_pylist()) <= {"mine"} for name in CONFLICTING_COLUMNS)
