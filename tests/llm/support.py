"""Small synthetic corpora and brute-force reference implementations of the corpus operators."""

import random
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, product

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CLASHING_NAMES = (
    "block bucket content count digest distribution draw group identity lines node nth offset owner page rate "
    "rated row section shared size sketch start words _position a.b"
).split()

_SYLLABLES = "an be co da en fi go ha in ju ka lo mi né or pu ra se ti ün".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words with occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    sources: Sequence[str | None] = ("web",),
) -> DataFrame:
    """Build a ``documents`` DataFrame, using each text's index as its ``doc_id``."""
    rows = [
        (n, text, "en", sources[n % len(sources)], text and len(text) or 0)
        for n, text in enumerate(texts)
    ]
    return table(spark, DOCUMENT_SCHEMA, rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def assert_clashing_columns_kept(df: DataFrame) -> None:
    arrow_table = df.toArrow()
    assert {
        value for name in CLASHING_NAMES for value in arrow_table[name].to_pylist()
    } == {"mine"}


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def brute_force_similarity(
    texts: dict[int, str | None], threshold: float = 0.8
) -> list[tuple[int, int, int]]:
    """Return each document's id, cluster id and near-duplicate count, by Jaccard similarity of word shingles."""
    shingles = {}
    for doc_id, text in texts.items():
        if words := (text or "").encode().split():
            shingles[doc_id] = {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
            }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    degrees = Counter()
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold:
            degrees.update((a, b))
            if clusters[a] is not clusters[b]:
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts]


def brute_force_repeats(
    texts: Sequence[str | None], min_length: int
) -> list[tuple[list[tuple], bytes]]:
    """Return each text's duplicate spans and the bytes that remain after removing them."""
    contents = [(text or "").encode() for text in texts]
    occurrences = defaultdict(list)
    for doc_id, content in enumerate(contents):
        for start in range(len(content) - min_length + 1):
            occurrences[content[start : start + min_length]].append((doc_id, start))
    spans = [[] for _ in texts]
    for doc_id, start in sorted(
        location
        for group in occurrences.values()
        if len(group) > 1
        for location in group
    ):
        span_start = (
            spans[doc_id].pop()[0]
            if spans[doc_id] and spans[doc_id][-1][1] >= start
            else start
        )
        spans[doc_id].append((span_start, start + min_length))

    def remove_spans(content: bytes, doc_spans: list[tuple]) -> bytes:
        boundaries = [
            0,
            *(position for span in doc_spans for position in span),
            len(content),
        ]
        return b"".join(
            content[start:stop]
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        )

    return [
        (doc_spans, remove_spans(content, doc_spans))
        for content, doc_spans in zip(contents, spans)
    ]


def brute_force_passage_bytes(
    texts: Sequence[str | None], min_length: int, min_words: int
) -> list[int]:
    """Count each text's bytes covered by duplicate substrings of at least ``min_length`` bytes or ``min_words`` words.

    Checks the shortest qualifying substring at every byte offset, both forwards and backwards.
    """
    min_words_pattern = re.compile(rb"\s*+(?:\S++\s++){%d}\S" % (min_words - 1))
    occurrences = defaultdict(list)
    for (doc_id, text), step in product(enumerate(texts), (1, -1)):
        content = (text or "").encode()[::step]
        for start in range(len(content)):
            match = min_words_pattern.match(content, start, start + min_length)
            stop = match.end() if match else start + min_length
            if stop <= len(content):
                occurrences[step, content[start:stop]].append(
                    (doc_id, range(len(content))[::step][start:stop])
                )
    covered = [set() for _ in texts]
    for doc_id, positions in (
        location
        for group in occurrences.values()
        if len(group) > 1
        for location in group
    ):
        covered[doc_id].update(positions)
    return list(map(len, covered))
