"""Synthetic text generators and readers for the test tables."""

import random

import numpy as np
import pyarrow.parquet as pq
from hypothesis import strategies as st

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    "  Leading and trailing spaces,   and  runs.  ",
    "It's they're we'll I'M 12345 3.14 a_b\n\nNext\nline \nend\n",
    "naïve cafe\u0301 ΟΔΟΣ İstanbul 日本語のテキスト 🙂🙃 \u00a0wide\u2003gap \u3000 \u0085x",
    "a <|endoftext|> b\n <|endoftext|>\nc<|startoftext|>d <s> </s> <unk> <0x41>",
    "▁marked ▁▁ spaces▁ \x00 nul \x1c\x1f \ufffd",
    "x" * 5000,
    " " * 70 + "word " * 3000,
]

# Generate arbitrary combinations of fragments that tokenizers treat specially.
edge_case_text_strategy = st.lists(
    st.sampled_from(
        [
            *" \n\t\r'.,!<|>_-0179asStZéß日🙂▁\u0301\u00a0\u0085\u2003\u3000\u0338\x00\x1c\x0b"
        ]
        + [
            "  ",
            "the",
            "ing",
            "'re",
            "'ll",
            "<|endoftext|>",
            "<|startoftext|>",
            "aaa",
            "Σ",
            "İ",
        ]
    ),
    max_size=40,
).map("".join)


def words(rng: random.Random, num_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced by new ones."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"e{rng.randrange(10**9)}"
    return " ".join(tokens)


def serialize_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def find_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[list[int]]:
    """Return the members of each node's connected component."""
    components = [[node] for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] += components[dst]
            for node in list(components[dst]):
                components[node] = components[src]
    return components
