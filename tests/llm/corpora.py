"""Small test corpora. All texts, labels, URLs and vectors are synthetic."""

import os
import random
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq

# Extra columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "score count key line tokens start kept n_removed held_out host shard rank".split()
)

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

_SYLLABLES = [
    "an",
    "ber",
    "co",
    "dé",
    "el",
    "fu",
    "gri",
    "ho",
    "ist",
    "ju",
    "ka",
    "lø",
    "mi",
    "nñ",
    "or",
    "pe",
]
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in ["", *_SYLLABLES] for c in ["", *_SYLLABLES]
]
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(1, len(_VOCABULARY) + 1))
)


def prose(rng, length):
    return " ".join(rng.choices(_VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=length))


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(_VOCABULARY)
    return " ".join(words)


def insulting(rng, length):
    """Generate text with roughly one synthetic toxic word per 20 words."""
    words = prose(rng, length).split() + rng.choices(
        ["zxqwit", "Vrxblot", "wyzzock"], k=2 + length // 20
    )
    rng.shuffle(words)
    return " ".join(words)


def make_edge_case_tables():
    rng = random.Random(5)
    base = prose(rng, 120)
    passage = prose(rng, 60)
    item = prose(rng, 30)
    edit_chain = [prose(rng, 150)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    lines = [prose(rng, rng.randint(1, 25)) for _ in range(12)]
    texts = [
        *[
            None,
            None,
            "",
            "",
            " \t\r\n\x0b\x0c ",
            "\n\n",
            "a",
            "A",
            "one two",
            "ONE  two\n",
            "two one",
            "É",
            "é",
        ],
        *[
            "a b c d",
            "a b c d e",
            "a b c d e f g",
            "a b c d e f g h",
            "nul\x00byte " * 30,
            "\x00" * 130,
            "z" * 99,
        ],
        *[
            "x" * 100,
            "y" * 101,
            "ab" * 400,
            " " * 300 + "end",
            "la " * 500,
            "日本語のテキスト。" * 20,
            "🙂🙃" * 40,
        ],
        "It's  they'll\N{NO-BREAK SPACE} \N{EM SPACE} \N{IDEOGRAPHIC SPACE}\n x\x85 \x1c y 12345 <|endoftext|> <|endoftext|>!",
        *[base] * 25,
        *[apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(70)],
        *edit_chain,
        *[
            f"{prose(rng, rng.randint(0, 40))} {passage} {prose(rng, rng.randint(0, 40))}"
            for _ in range(40)
        ],
        *[
            "\n".join(
                apply_random_edits(rng, line, rng.randint(0, 1))
                for line in rng.choices(lines, k=4)
            )
            for _ in range(40)
        ],
        *[
            item.upper(),
            f"{item}, {item}",
            f"{prose(rng, 700)} {item}",
            " ".join(item.split()[:12]),
            "Odd-TINY_item!",
        ],
        *[
            f"{' '.join(item.split()[3:16])} {prose(rng, n_padding_words)}"
            for n_padding_words in (247, 248)
        ],
        f"{prose(rng, 30_000)} {passage} {passage}",
    ]
    toxic_texts = [insulting(rng, rng.randint(20, 200)) for _ in range(30)]
    ids = rng.sample(range(-50, 5000), len(texts) + len(toxic_texts))
    documents = list(zip(ids, texts + toxic_texts))
    documents += [
        *documents[30:33],
        (None, base),
        (None, None),
        (2**62, "last"),
        (2**62, "same id, other text"),
    ]
    labels = [
        (doc_id, int(text in toxic_texts))
        for doc_id, text in documents[:-7]
        if doc_id % 4
    ]
    vectors = [[rng.gauss(0, 1) * (1 + i % 3) for _ in range(6)] for i in range(150)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [float("nan")] * 6,
        [float("-inf"), 1.0],
    ]
    return {
        "documents": documents,
        "labels": [
            *labels,
            *labels[:3],
            (None, 1),
            (ids[0], None),
            (ids[1], 7),
            (10**9, 1),
        ],
        "benchmark": [
            *[
                (9, item),
                (9, item),
                (10, f"{item} and more"),
                (None, passage),
                (11, None),
                (12, " ... "),
            ],
            *[(13, "odd tiny item"), (14, "É"), (15, "la " * 20), (16, prose(rng, 13))],
        ],
        "pages": [
            *enumerate(
                [
                    None,
                    "",
                    "no scheme",
                    "://",
                    "http://org",
                    "http://ORG/",
                    "http://xorg/",
                    "x://É.Example.org/es/?q",
                ]
            ),
            *enumerate(
                [
                    "http://a.example.org/en/12#x",
                    "http://example.org/en/2",
                    "http://notexample.org/es/",
                ],
                10,
            ),
            *enumerate(
                [
                    "http://a.com?u=http://b.org/",
                    "http://a.com/de",
                    "http://a.com/de/\n1",
                    "http://a.com:80/de/",
                ],
                20,
            ),
            *[
                (30, "http://a.com/fr/"),
                (30, "http://a.com/fr/"),
                (None, "http://a.org/"),
                (31, "http://a.net" + "/x" * 2000),
            ],
        ],
        "embeddings": [
            *enumerate(vectors + [vectors[20]] * 40 + [[9.0, 9.0]]),
            *zip(range(200, 400, 20), invalid_vectors),
            *[(3, vectors[3]), (None, vectors[4])],
        ],
    }


def write_corpus(folder, tables):
    """Write each corpus table as Parquet with CONFLICTING_COLUMNS added. Missing tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        columns = {
            column: pa.array([row[i] for row in rows], dtype)
            for i, (column, dtype) in enumerate(schema.items())
        }
        if name == "documents":
            lengths = pa.array(
                [text and len(text) or None for _, text in rows], pa.int64()
            )
            columns |= {
                "lang": pa.nulls(len(rows), pa.string()),
                "source": pa.repeat("web", len(rows)),
                "n_chars": lengths,
            }
        columns |= {
            column: pa.repeat("clash", len(rows)) for column in CONFLICTING_COLUMNS
        }
        pq.write_table(pa.table(columns), os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def read_corpus_rows(folder, name):
    table = pq.read_table(
        os.path.join(folder, f"{name}.parquet"), columns=list(SCHEMAS[name])
    )
    return list(zip(*table.to_pydict().values()))


def read_values_by_id(folder, name="documents"):
    """Return texts or URLs keyed by id, in ascending id order.

    As in the operators, null ids are dropped, null values become empty strings, and the greatest value per id is kept.
    """
    return dict(
        sorted(
            (key, value or "")
            for key, value in read_corpus_rows(folder, name)
            if key is not None
        )
    )


def create_documents_df(spark, texts):
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*pairs))), schema=pa.schema(SCHEMAS["documents"]))
    )


def collect_by_id(df, *columns):
    """Collect `columns` into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
