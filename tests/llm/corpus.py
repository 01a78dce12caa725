"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re

from tillflow.llm.text import WORD_PATTERN
from tillflow.llm.vocabularies import TOKENIZER_DIR_ENV_VAR

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
PYTHON_OPERATOR_PATTERN = re.compile("Python|Pandas|Arrow")
SYLLABLES = "an er in on the re st ou ing ha le mi so ta ve cu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "ÉCOLE école İstanbul ΟΔΟΣ \N{KELVIN SIGN} e\N{COMBINING ACUTE ACCENT}",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}here\x1f\x85 \x00nul",
    "手机 🎁🎁 ▁mark ﬁne ｆull",
    "  it's  we'll 12,345.6 <|endoftext|> <|EndOfText|>x<s> </s> <unk> <0x41>\n\n",
]


def create_documents(spark, texts, lang="en", source="web"):
    return spark.createDataFrame(
        [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def collect_sorted_by_id(df, *columns):
    """Collect `columns` (default: all) ordered by doc_id, as scalars if only one is given."""
    rows = df.orderBy("doc_id").select(*columns or ["*"]).collect()
    return [row[0] for row in rows] if len(columns) == 1 else rows


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def shingles(text, width):
    words = re.findall(WORD_PATTERN, ascii_lower(text))
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def get_tokenizer_path(name):
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)
