"""Small test corpora built from synthetic text."""

import random
import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import frame

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "en": "th he an ing er ou st ea wh ly ed".split(),
    "de": "sch ein ung ber ich keit zu pf ä ü ge".split(),
    "fr": "eau ment que oi é è ou ç aux elle le".split(),
    "ru": "ст но то на ен ов ни ра во ко ль".split(),
}


def generate_text(seed, num_words, lang="en"):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice((1, 2, 2, 3, 4))))
        for _ in range(num_words)
    ]
    sentences = (words[start : start + 9] for start in range(0, num_words, 9))
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def make_edge_case_rows():
    """Return rows covering null, empty, blank, very long and mixed-script text, null IDs, and duplicate IDs and rows."""
    shared_text = generate_text("shared", 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "a"),
        (5, "Two WORDS"),
        (6, shared_text),
        (6, shared_text),
        (7, shared_text.replace(" ", "\n ")),
        (7, generate_text("same id", 40, "de")),
        (None, shared_text),
        (None, generate_text("no id", 50, "fr")),
        (
            -8,
            "日本語のテキスト 😀    İß \x00 \x1c ▁ "
            + generate_text("scripts", 30, "ru"),
        ),
        (9, "12345 ... !!!"),
        (2**40, generate_text("long", 200_000)),
        (11, "x" * 5000),
    ]


def create_docs_df(spark, rows, num_partitions=3):
    """Create a (doc_id, text) DataFrame with extra columns whose names collide with those the operators use."""
    colliding_cols = "score kept spans count fingerprint ids key row training hit_spans _row _text _body _root".split()
    return (
        frame(spark, rows, DOCS_SCHEMA)
        .repartition(num_partitions)
        .selectExpr("*", *(f"'x' as {name}" for name in colliding_cols))
    )


def with_ids(texts):
    return list(enumerate(texts))


def read_table_rows(data_dir, table_name="documents", columns=("doc_id", "text")):
    """Read a dataset table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def with_flipped_labels(data_dir, output_dir, table_name, label_col, fold, folds):
    """Copy a dataset's corpus to `output_dir`, giving every held-out row a different label from `label_col`."""
    shutil.copyfile(f"{data_dir}/documents.parquet", output_dir / "documents.parquet")
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    rows = table.to_pylist()
    labels = sorted(set(table[label_col].drop_null().to_pylist()))
    for row in rows:
        if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold:
            row[label_col] = labels[row[label_col] == labels[0]]
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema), output_dir / f"{table_name}.parquet"
    )
    return str(output_dir)
