"""Exact deduplication by content-defined chunking, using only DataFrame functions.

Each text is split into chunks at content-defined boundaries. Identical chunks share an identifier,
which is verified against their bytes, and a text's *recipe* is the ordered list of its chunk
identifiers. Two texts are equal if and only if their recipes are. Chunk bytes are shuffled once,
after map-side deduplication; every later step shuffles only recipes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_if,
    expr,
    is_valid_utf8,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerpulse.llm.documents import (
    DOC_KEY,
    doc_id,
    doc_key,
    keep_documents,
    explode_copies,
    text,
)
from ledgerpulse.llm.workspace import Workspace, materialise
from ledgerpulse.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    salted_join,
)

_MAX_PIECE_CHARS = 256
_PIECE_PATTERN = rf"(?s)[^.!?\n]{{0,{_MAX_PIECE_CHARS - 1}}}."


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    Text is first split into pieces, each ending at a sentence or line boundary or after 256
    characters. A chunk ends after a piece whose hash is a multiple of ``mean_pieces``, or after
    ``most_pieces`` pieces, so an edit changes only nearby chunks. These settings do not affect
    deduplication results; a smaller ``digest_bits`` only means more hash collisions to resolve.
    """

    mean_pieces: int = 16
    most_pieces: int = 64
    digest_bits: int = 64


def chunk_documents(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return a row per chunk with ``position`` and ``digest``. Empty text gives one empty chunk."""
    fixed_size_pieces = expr(f"""
        flatten(transform(array(bytes), content -> transform(
            sequence(1, greatest(length(content), 1), {_MAX_PIECE_CHARS}),
            at -> string(substring(content, at, {_MAX_PIECE_CHARS})))))""")
    # Regexes work on decoded characters, so they would repair malformed UTF-8 and hide differences.
    pieces = when(
        (col("text") != "") & is_valid_utf8("text"),
        regexp_extract_all("text", lit(_PIECE_PATTERN), 0),
    ).otherwise(fixed_size_pieces)
    boundaries = expr(
        f"""
        filter(sequence(1, size(pieces)),
               n -> n = size(pieces) OR xxhash64(pieces[n - 1]) % {config.mean_pieces} = 0)"""
    )
    max_pieces = config.most_pieces
    chunks = expr(
        f"""
        flatten(transform(cuts, (cut, n) -> transform(
            sequence(coalesce(get(cuts, n - 1), 0) + 1, cut, {max_pieces}),
            at -> array_join(slice(pieces, at, least({max_pieces}, cut - at + 1)), ''))))"""
    )
    return (
        docs.select(*doc_key(), doc_id(), text(), text().cast("binary").alias("bytes"))
        .withColumns({"text_sha256": sha2("bytes", 256), "pieces": pieces})
        .withColumn("cuts", boundaries)
        .select(
            *DOC_KEY,
            "doc_id",
            "text_sha256",
            posexplode_outer(chunks).alias("position", "chunk"),
        )
        .withColumn(
            "digest", shiftrightunsigned(xxhash64("chunk"), 64 - config.digest_bits)
        )
    )


def _resolve_hash_collisions(chunks: DataFrame, workspace: Workspace) -> DataFrame:
    """Add a ``variant`` column so that ``(digest, variant)`` uniquely identifies chunk content."""
    distinct = chunks.select("digest", "chunk").distinct()
    collisions = workspace.save(
        distinct.groupBy("digest").count().filter("count > 1").select("digest")
    )
    if collisions.isEmpty():
        return chunks.withColumn("variant", lit(0))
    variants = workspace.save(
        chunks.join(broadcast_if_small(collisions, 16), "digest", "left_semi")
        .select("digest", "chunk")
        .distinct()
        .withColumn(
            "variant", row_number().over(Window.partitionBy("digest").orderBy("chunk"))
        )
    )
    (max_chunk_bytes,) = variants.agg(F.max(octet_length("chunk"))).first()
    join_keys = ["digest", "chunk"]
    salt_columns = [*DOC_KEY, "position"]
    if is_broadcastable(variants, max_chunk_bytes + 32):
        joined = chunks.join(broadcast(variants), join_keys, "left")
    else:
        joined = salted_join(
            chunks, variants, join_keys, spread_by=salt_columns, how="left"
        )
    return joined.fillna({"variant": 0})


def build_chunk_recipes(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Materialise a row per document with its ``recipe``, ``text_sha256`` and ``copies`` count."""
    entries = sort_array(collect_set(struct("position", "digest", "variant")))
    with Workspace(docs.sparkSession) as workspace:
        return materialise(
            _resolve_hash_collisions(chunk_documents(docs, config), workspace)
            .groupBy(*DOC_KEY, "doc_id", "text_sha256")
            .agg(
                transform(entries, lambda entry: entry.dropFields("position")).alias(
                    "recipe"
                ),
                count_if(col("position") == 0).alias("copies"),
            )
        )


def _mark_duplicates(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    recipes = build_chunk_recipes(docs, config)
    groups = materialise(
        recipes.groupBy("recipe").agg(
            F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
        )
    )
    joined = salted_join(
        recipes, groups, ["recipe"], spread_by=DOC_KEY, size="group_size"
    )
    return joined.withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))


def find_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps
    exactly one row, the one with the largest id, even if that row is itself repeated. A null id
    is kept only if the group has no other. ``group_size`` counts rows. Other columns are ignored,
    and empty input returns no rows.
    """
    return explode_copies(_mark_duplicates(docs, config)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``find_exact_duplicates``, with all columns unchanged."""
    return keep_documents(docs, _mark_duplicates(docs, config))
