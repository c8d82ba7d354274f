"""Small synthetic text corpora for the tests."""

import random
import re

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "  Two\twords \n",
    "ÉCOLE École école 　 漢字 🙂\x00\x1c",
    "tag <|endoftext|> and\n\n<|endoftext|>it's  don't.,  3.5,x.com ",
    "x" * 20_000,
    "again " * 3000,
]


def split_words(text, lower=False):
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_text(seed, n_words=60):
    """Generate random words of one to three syllables. Shorter words repeat more often."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha vé dor".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


def numbered(texts, start=0):
    return list(enumerate(texts, start))


def with_conflicting_columns(df, *names):
    """Add string columns whose names collide with an operator's internal or output columns."""
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in names))
