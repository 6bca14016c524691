"""Group the words in a corpus with much more frequent spellings at edit distance 1.

Near pairs (words at edit distance 1) are those accepted by the composition of the vocabulary's
minimal acceptor, a one-edit transducer and the acceptor again (``word_automata``). For a large
corpus that automaton does not fit on one machine, so it is partitioned by initial state:

1. The words of a near pair match before and after the position where they first differ. A
   *partition* covers one word length and one range of such positions. Its words share the prefix
   before the range, which leads to its initial state, and the suffix after it. The substring in
   between is a word's *infix*.
2. Each word is assigned to four partitions: for each of its halves, once as the shorter and once as
   the longer word of a pair. A partition with too many characters for one task is split in half
   again, down to a single position.
3. Tasks minimise the infixes of many partitions into one acceptor and enumerate the composition
   from each initial state. Every near pair belongs to exactly one partition.

Only a bounded list of skewed keys is broadcast, and no words are collected to the driver.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    lit,
    regexp_extract_all,
    translate,
)

from ledgerpulse.functions.sql import extend, aliased_columns, union_all
from ledgerpulse.llm.documents import text
from ledgerpulse.llm.word_automata import Acceptor, one_edit_pairs
from ledgerpulse.llm.workspace import Workspace, ship_library, materialise
from ledgerpulse.operators.joins import salted_join

_PARTITION_KEY = ["size", "low", "high", "prefix", "suffix"]
_PAIR_SCHEMA = pa.schema(
    {"word": pa.string(), "n": pa.int64(), "near": pa.string(), "near_n": pa.int64()}
)
_PAIRS_PER_BATCH = 10_000

# Append a terminator so that an insertion at the end of a word still precedes a character.
_TERMINATED_WORD = "concat(word, ' ')"


@dataclass(frozen=True)
class SpellingConfig:
    """Settings for word extraction and spelling variant detection.

    Words are maximal runs of the character class ``letters``, which must not include the space,
    with A-Z lowercased. They have at least ``min_length`` code points and ``min_count`` occurrences.
    A canonical form occurs at least ``dominance`` times as often as its variant.
    ``automaton_letters`` limits the size of each task's automaton and does not affect the results.
    """

    letters: str = r"A-Za-zÀ-ÿ"
    min_length: int = 6
    min_count: int = 5
    dominance: int = 5
    automaton_letters: int = 50_000

    def __post_init__(self) -> None:
        if self.dominance <= 1:
            raise ValueError(
                "A form must be commoner than its variant, or forms could be circular"
            )


def count_words(
    docs: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return each ``word`` in the corpus with its occurrence count ``n``."""
    word_pattern = lit(f"[{config.letters}]{{{max(config.min_length, 1)},}}+")
    raw_words = docs.select(
        explode_outer(regexp_extract_all(text(), word_pattern, 0)).alias("run")
    )
    lowercased = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    counts = raw_words.groupBy(lowercased.alias("word")).agg(count("run").alias("n"))
    return counts.filter(col("n") >= max(config.min_count, 1))


def _split_partitions(entries: DataFrame) -> DataFrame:
    """Split each word's position range ``[low, high)`` in two, emitting a row per non-empty half."""
    midpoint = "int((low + high) div 2)"
    ranges = f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)"
    return extend(
        entries.selectExpr("word", "n", "size", ranges).filter("low < high"),
        prefix="left(word, low)",
        suffix=f"right({_TERMINATED_WORD}, size - high)",
    )


def _partition_words(
    words: DataFrame, config: SpellingConfig, workspace: Workspace
) -> DataFrame:
    """Assign words to partitions that fit in one task, dropping single-word partitions."""
    sizes = "explode(array(length(word) + 1, length(word))) AS size"
    entries = words.selectExpr("word", "n", sizes).selectExpr(
        "*", "0 AS low", "size AS high"
    )
    is_oversized = (
        f"high - low > 1 AND members * (high - low) > {config.automaton_letters}"
    )
    completed = []
    while True:
        entries = _split_partitions(entries)
        partition_sizes = entries.groupBy(_PARTITION_KEY).agg(
            count("*").alias("members")
        )
        candidate_partitions = workspace.save(partition_sizes.filter("members > 1"))
        entries = salted_join(
            entries,
            candidate_partitions,
            _PARTITION_KEY,
            spread_by=["word"],
            size="members",
        )
        if candidate_partitions.filter(is_oversized).isEmpty():
            return union_all([*completed, entries])
        entries = workspace.save(entries)
        completed.append(entries.filter(f"NOT ({is_oversized})"))
        entries = entries.filter(is_oversized)


def _iter_near_pairs(
    entries: Iterator[tuple], config: SpellingConfig
) -> Iterator[tuple]:
    """Yield near pairs and their counts from ``(*_PARTITION_KEY, word, n)`` rows sorted by key."""
    acceptor = Acceptor()
    for (_, low, high, _, suffix), rows in groupby(entries, itemgetter(slice(-2))):
        infixes = {
            f"{word} "[low:].removesuffix(suffix): (word, n) for *_, word, n in rows
        }
        shorter = {infix for infix in infixes if len(infix) == high - low}
        if not shorter:
            continue
        if len(acceptor.arcs) > config.automaton_letters:
            acceptor = Acceptor()
        longer_state = (
            acceptor.add(infixes.keys() - shorter)
            if len(infixes) > len(shorter)
            else None
        )
        for infix, near_infix in one_edit_pairs(
            acceptor, acceptor.add(shorter), longer_state
        ):
            yield *infixes[infix], *infixes[near_infix]


def find_near_pairs(
    words: DataFrame, workspace: Workspace, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Find all pairs of words at edit distance 1.

    ``words`` (``word``, ``n``) must be deduplicated and materialised. An edit inserts, deletes or
    replaces one code point. Each pair is returned once, as ``word``, ``n``, ``near`` and ``near_n``.
    The result depends on tables in ``workspace``.
    """

    def enumerate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for pairs in batched(_iter_near_pairs(rows, config), _PAIRS_PER_BATCH):
            yield pa.record_batch(list(zip(*pairs)), schema=_PAIR_SCHEMA)

    ship_library(words.sparkSession)
    entries = _partition_words(words, config, workspace).select(
        *_PARTITION_KEY, "word", "n"
    )
    partitioned = entries.repartition(*_PARTITION_KEY).sortWithinPartitions(
        _PARTITION_KEY
    )
    return partitioned.mapInArrow(
        enumerate_pairs, "word string, n long, near string, near_n long"
    )


def _with_canonical_forms(
    words: DataFrame, pairs: DataFrame, config: SpellingConfig
) -> DataFrame:
    symmetric_pairs = (
        "stack(2, word, near, near_n, near, word, n) AS (word, near, near_n)"
    )
    top_neighbour = (
        "min(struct(-near_n AS rarity, near)) FILTER (WHERE near IS NOT NULL)"
    )
    is_variant = f"-best.rarity >= {config.dominance} * n"
    return (
        union_all([words, pairs.selectExpr(symmetric_pairs)])
        .groupBy("word")
        .agg(*aliased_columns(n="max(n)", n_near="count(near)", best=top_neighbour))
        .selectExpr(
            "word",
            f"IF({is_variant}, best.near, NULL) AS form",
            f"IF({is_variant}, best.near, word) AS root",
            "n",
            "n_near",
            f"IF({is_variant}, -best.rarity, NULL) AS form_n",
        )
    )


def _resolve_roots(words: DataFrame, workspace: Workspace) -> DataFrame:
    """Resolve each word's ``root`` by pointer jumping until convergence.

    Counts at least double from a word to its canonical form, so at most six passes are needed.
    """
    while True:
        variants = words.filter("form IS NOT NULL").selectExpr(
            "word AS root", "root AS above"
        )
        joined = workspace.save(
            salted_join(words, variants, ["root"], spread_by=["word"], how="left")
        )
        if joined.filter("above IS NOT NULL").isEmpty():
            return words
        words = extend(joined, root="coalesce(above, root)").drop("above")


def group_variants(
    docs: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Group spelling variants under their canonical forms.

    Returns one row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    ``n_near`` counts the words at edit distance 1. ``form`` is the most frequent of them, with ties
    broken by code point order. If it misses the ``dominance`` threshold, ``form`` and its count
    ``form_n`` are null. ``root`` is the last word in the chain of forms and identifies the group.

    Null and empty texts contribute no words, texts and words are never truncated, and duplicate rows
    are counted each time. Only ``text`` is read, and empty input returns no rows.
    """
    with Workspace(docs.sparkSession) as workspace:
        words = workspace.save(count_words(docs, config))
        with_forms = workspace.save(
            _with_canonical_forms(
                words, find_near_pairs(words, workspace, config), config
            )
        )
        return materialise(_resolve_roots(with_forms, workspace))
