"""Small test corpora and pure-Python reference implementations for the corpus operators."""

import os
import re
import struct
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

# The operators' intermediate and output column names. Test inputs include them to check for name collisions.
CONFLICTING_COLUMN_NAMES = "id key all node size count term first kept spans row start masked title host path digest held_out".split()

# All texts here are synthetic test data, including the personal identifiers and garbled strings.
PROSE = " ".join(f"The keeper{i} of the lamp{i} waits." for i in range(12))
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One two three four",
        "one two three four five",
        PROSE,
        PROSE,
    ),
    "İSTANBUL ΟΔΟΣ Straße a\u00a0b \u2003 c\u0085 d\x1ce 🎬𝒜 e\u0301\0 it's  <|endoftext|>  x.\n\n\n y ",
    "line\r\nline\r\nline\n\n\nline\n \n \n#*$%&|<> " + "echo " * 40,
    "Write to ada@example.org or ada (at) example dot org. " + PROSE.upper(),
    PROSE.replace("keeper", "baker"),
    " ".join(f"of w{i % 9973}{'.' * (i % 2)}" for i in range(30_000)),
]
EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS),
    (6, PROSE),
    (7, "another text under the same id"),
    (None, PROSE),
    (None, None),
]


def table(rows, *columns):
    """Build an Arrow table with an int64 column followed by string columns, plus ``CONFLICTING_COLUMN_NAMES``."""
    types = [pa.int64(), *[pa.string()] * len(columns)]
    arrays = {
        name: pa.array([row[i] for row in rows], types[i])
        for i, name in enumerate(columns)
    }
    return pa.table(
        arrays
        | dict.fromkeys(
            CONFLICTING_COLUMN_NAMES, pa.array(["x"] * len(rows), pa.string())
        )
    )


def documents(spark, rows):
    return spark.createDataFrame(table(list(rows), "doc_id", "text"))


def create_pages_df(spark, rows):
    return spark.createDataFrame(table(list(rows), "page_id", "url", "html"))


def read_table_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def collect_multiset(df):
    """Collect a DataFrame into a ``Counter`` of row tuples."""
    return Counter(map(tuple, df.collect()))


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def load_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def checksum(token_ids):
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
