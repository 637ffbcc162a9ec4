"""Small test corpora. All texts are synthetic."""

import random

from churnspan.schemas import BIGINT, STRING, schema
from tests.support import create_df

DOCUMENTS = schema(
    doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
)

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row content_hash doc_id_twin digest node root kept class_id score ranges left size slice order offset block "
    "length rank parts spans count sketch satisfied notices row_no taken a.b"
).split()
WIDE_DOCUMENTS = schema(DOCUMENTS, **dict.fromkeys(COLLIDING_COLUMNS, STRING))

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wé".split()


def make_words(seed, count):
    """Generate random words, about a quarter of which are English stop words."""
    rng = random.Random(seed)

    def make_word():
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    return [
        rng.choice(["the", "of", "and", "is"]) if rng.random() < 0.25 else make_word()
        for _ in range(count)
    ]


def make_text(seed, count=60, words_per_line=12):
    words = make_words(seed, count)
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, count, words_per_line)
    )


def make_document(doc_id, text, source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def make_documents(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty, blank and very long texts, ties, and duplicate rows and IDs."""
    return [
        make_document(1, make_text(1)),
        make_document(1, make_text(1)),
        make_document(2, make_text(1), "books"),
        make_document(3, None),
        make_document(4, ""),
        make_document(5, " \n\t "),
        make_document(6, make_text(6, 120_000), "books"),
        make_document(7, make_text(7), None) | {"lang": None, "n_chars": None},
        make_document(None, make_text(8)),
        make_document(9, make_text(9)),
        make_document(9, make_text(10)),
        make_document(-11, "😀 naïve 中文 text\r\n"),
        dict.fromkeys(DOCUMENTS.names),
    ]


def with_colliding_columns(rows):
    return [row | {name: f"own {name}" for name in COLLIDING_COLUMNS} for row in rows]


def documents(spark, rows):
    """Create a multi-partition DataFrame from the rows, with the colliding columns added."""
    return create_df(spark, with_colliding_columns(rows), WIDE_DOCUMENTS).repartition(3)


def find_connected_components(items, is_linked):
    """Label each item with the smallest index in its connected component, using all-pairs comparison."""
    labels = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            if labels[i] != labels[j] and is_linked(items[i], items[j]):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(rng, words, n_edits):
    """Return a copy of the word list with random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return edited
