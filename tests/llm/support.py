"""Small synthetic corpora and brute-force reference implementations for tests."""

import random
from collections.abc import Iterable
from functools import cache

from tokenizers import Tokenizer

from tillhouse.llm.queries import TOKENIZER
from tillhouse.llm.tokens import tokenizer_path
from tillhouse.sources.tables import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row doc key size weight length rank node start group task fingerprint width kept _range cell".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "naïve 😀 你好\u00a0мир",
    "a\r\n\r\nb  c's \n d",
    "x <|endoftext|> y",
    "ab" * 9000,
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [1.0, None] * 4,
    [float("nan")] * 8,
    [float("inf"), 1.0] * 4,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate reproducible text from words built out of random syllables."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa te vi po da be an or el us".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame of up to three partitions, with extra columns to expose name collisions and quoting bugs."""
    extra_cols = [f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES]
    return (
        create_local_dataframe(spark, list(rows), schema)
        .selectExpr("*", *extra_cols, "1 AS `dotted.name`")
        .coalesce(3)
    )


def find_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(
    text: str | None, eos_id: int, name: str = TOKENIZER
) -> list[int]:
    """Encode the full text in a single ``tokenizers`` call and append the EOS token ID."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]
