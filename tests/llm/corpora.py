"""Small test corpora. All text is synthetic."""

import random
import re
import string

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' output and intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key id row_no node digest kept count size shard slot host path rule verdict epoch word_offset quality_score "
    "token_ids n_tokens score pii_spans component component_id word draw a.b"
).split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_FUNCTION_WORDS = "the of and to a in is it for on with as".split()
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


def split_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def generate_prose(seed, num_words=120):
    """Generate sentences of random pseudo-words mixed with common function words."""
    rng, words = random.Random(seed), []
    for index in range(num_words):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else pseudo_word
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + "." * (rng.random() < 0.09 or index == num_words - 1))
    return " ".join(words)


def replace_random_words(text, seed, num_replacements):
    """Replace randomly chosen words with tokens unique to the seed and position."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return create_df(spark, records, DOCUMENTS_SCHEMA)


def with_clashing_columns(df):
    for name in CLASHING_COLUMNS:
        df = df.selectExpr("*", f"'mine' AS `{name}`")
    return df


EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "a"),
    (3, " \t\n", "a"),
    (4, "One", None),
    (5, "one\n", "b"),
    (6, "Ünï cödé\u00a0spaces\u2003stay 😀 İ\x1c\x85", "b"),
    (7, generate_prose(7), "a"),
    (7, generate_prose(7), "a"),
    (8, generate_prose(7).replace(" ", " \r\n\v\f"), "b"),
    (9, generate_prose(9), "b"),
    (9, generate_prose(10), "b"),
    (None, generate_prose(9), "a"),
    (None, generate_prose(11), None),
    (None, None, None),
    (-(2**63), generate_prose(12, 400_000), "a"),
]
