"""Byte-level BPE tokenization using a lookup table of the corpus's distinct words.

Texts are pre-tokenized into words at boundaries that no token can cross. Each distinct word is
encoded once, and its token ids are joined back to its positions. Word frequencies are heavily
skewed, so the join is split in two: the most frequent words are broadcast, up to a size limit, and
only occurrences of the remaining words are shuffled.
"""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    floor,
    get,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)
from tokenizers import Tokenizer

from colophon.llm.batches import (
    Batches,
    to_list_array,
    get_string_buffers,
    map_batches,
    map_columns,
    get_list_offsets,
    iter_batch_slices,
)
from colophon.llm.documents import (
    select_keyed_texts,
    unpack_rows,
    join_document_results,
)
from colophon.llm.tables import read_corpus
from colophon.llm.text import let
from colophon.operators.counting import sum_by
from colophon.sources.catalog import Source
from colophon.sources.scratch import frees_scratch, materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_SPACE, _STOP, _LETTER = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (whitespace, ".,", ascii_letters)
)
# Lookup table indexed by the first two UTF-8 bytes of non-ASCII whitespace characters.
_IS_MULTIBYTE_SPACE = np.isin(
    np.arange(2**16), [0xC285, 0xC2A0, 0xE19A, 0xE1A0, 0xE280, 0xE281, 0xE380]
)
_RARE_WORD_ID = -1


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer `definition` in the JSON format of the `tokenizers` library."""

    definition: str

    @classmethod
    def load(cls, path: str | os.PathLike = "") -> "Vocabulary":
        """Load a tokenizer file, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        return cls(file.read_text(encoding="utf-8"))

    def __post_init__(self) -> None:
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["rstrip"] or re.search(r"[\s.,]", token["content"])
                for token in added_tokens
            )
        ):
            raise ValueError(
                "only a plain byte-level BPE tokenizer can encode word by word"
            )

    def pieces(self) -> pa.Table:
        """Return a table mapping each token `id` to its raw bytes (`piece`)."""
        config = json.loads(self.definition)
        # Printable Latin-1 bytes map to themselves; the rest map to code points starting at U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        char_to_byte = {chr(byte): byte for byte in printable}
        non_printable = sorted(set(range(256)) - set(printable))
        char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
        tokens = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
        pieces = [
            (
                bytes(map(char_to_byte.get, token))
                if set(token) <= char_to_byte.keys()
                else token.encode()
            )
            for token in tokens.values()
        ]
        return pa.table({"id": pa.array(list(tokens), pa.int32()), "piece": pieces})


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words, returning a flat word array and each text's offsets into it.

    A word includes its leading whitespace. It ends before the next whitespace, or before a period
    or comma that follows an ASCII letter.
    """
    content, offsets = get_string_buffers(texts)
    padded = np.pad(content, (0, 3))
    candidates = np.flatnonzero(content <= ord("."))
    spaces, punctuation = (
        candidates[mask.take(content[candidates])] for mask in (_SPACE, _STOP)
    )
    prev3, prev2, prev1 = (
        padded.take(spaces - lag).astype(np.uint16) for lag in (3, 2, 1)
    )
    after_multibyte_space = _IS_MULTIBYTE_SPACE.take(
        prev3 << 8 | prev2
    ) | _IS_MULTIBYTE_SPACE.take(prev2 << 8 | prev1)
    is_start = np.zeros(len(content) + 1, bool)
    is_start[offsets] = True
    is_start[spaces[~_SPACE.take(prev1) & ~after_multibyte_space]] = True
    is_start[punctuation[_LETTER[padded[punctuation - 1]]]] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, *map(pa.py_buffer, (starts, content))
    )
    return words.dictionary_encode(), np.searchsorted(starts, offsets)


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct `word` in the corpus with its count `n` and its token `ids`."""
    definition_bc = docs.sparkSession.sparkContext.broadcast(vocabulary.definition)

    def encode_words(batches: Batches) -> Batches:
        tokenizer = Tokenizer.from_str(definition_bc.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            words = batch["word"].to_pylist()
            ids = [
                tokenizer.encode(word, add_special_tokens=False).ids for word in words
            ]
            yield batch.append_column("ids", pa.array(ids, pa.list_(pa.int32())))

    partial_counts = map_batches(
        docs.select("text"), _count_words, "word string, n long"
    )
    word_counts = sum_by(partial_counts, ["word"], ["n"])
    return map_batches(word_counts, encode_words, "word string, n long, ids array<int>")


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch, "text"):
            words, _ = _pretokenize(batch_slice["text"])
            yield pa.record_batch(
                {"word": words.dictionary, "n": np.bincount(words.indices)}
            )


@frees_scratch
def encode(
    docs: DataFrame, vocabulary: Vocabulary, broadcast_bytes: int = 24 * 2**20
) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens` and `ids`, matching the `tokenizers` library.

    `packed` holds the same ids as little-endian unsigned 32-bit integers. Special tokens in a text
    are recognised but never added. A null or empty text has no tokens, and long texts are not
    truncated. `doc_id` may be null, and duplicate rows are preserved. `broadcast_bytes` caps how
    much of the word table is broadcast and does not affect the result.
    """
    word_table = materialize(build_word_table(docs, vocabulary))
    is_common = col("n") > _find_rare_word_threshold(word_table, broadcast_bytes)
    common_words_bc = docs.sparkSession.sparkContext.broadcast(
        word_table.filter(is_common)
        .toArrow()
        .sort_by([("n", "descending")])
        .drop("n")
        .combine_chunks()
    )

    def look_up_common_words(texts: pa.Array) -> list[pa.Array]:
        words, offsets = _pretokenize(texts)
        codes = pc.index_in(
            common_words_bc.value["word"], words.dictionary
        ).combine_chunks()
        code_to_slot = np.full(len(words.dictionary), _RARE_WORD_ID, np.int32)
        code_to_slot[codes.drop_null().to_numpy()] = np.flatnonzero(codes.is_valid())
        slots = code_to_slot.take(words.indices)
        rare_positions = np.flatnonzero(slots == _RARE_WORD_ID)
        rare_words = words.take(rare_positions).dictionary_decode()
        return [
            to_list_array(slots, offsets),
            to_list_array(rare_words, np.searchsorted(rare_positions, offsets)),
        ]

    def assemble_token_ids(
        doc_slots: pa.Array, rare_ids: pa.Array
    ) -> list[pa.Array | np.ndarray]:
        common_ids = common_words_bc.value["ids"]
        slots = doc_slots.flatten().to_numpy().copy()
        flat_rare_ids = rare_ids.flatten().cast(common_ids.type)
        slots[slots == _RARE_WORD_ID] = len(common_ids) + np.arange(len(flat_rare_ids))
        ids_per_word = pa.concat_arrays([*common_ids.chunks, flat_rare_ids]).take(slots)
        ids = ids_per_word.flatten().to_numpy()
        offsets = get_list_offsets(ids_per_word)[get_list_offsets(doc_slots)]
        packed = [
            doc_tokens.tobytes()
            for doc_tokens in np.split(ids.astype("<u4"), offsets[1:-1])
        ]
        return [
            np.diff(offsets),
            to_list_array(ids, offsets),
            pa.array(packed, pa.binary()),
        ]

    # The lookup runs twice, which is cheaper than materializing a second copy of the corpus.
    lookup_schema = "slots array<int>, rare array<string>"
    slots_df = map_columns(
        select_keyed_texts(docs), ["text"], look_up_common_words, lookup_schema
    )
    rare_ids_df = materialize(
        slots_df.select("doc", posexplode("rare").alias("position", "word"))
        .join(word_table.filter(~is_common), "word")
        # A document's words are spread across all tasks, so map-side aggregation would not help.
        .repartition("doc")
        .groupBy("doc")
        .agg(sort_array(collect_set(struct("position", "ids"))).ids.alias("rare_ids"))
    )
    joined_df = join_document_results(slots_df, rare_ids_df).select(
        "doc.doc_id", "slots", "rare_ids"
    )
    output_schema = "n_tokens long, ids array<int>, packed binary"
    return map_columns(
        joined_df, ["slots", "rare_ids"], assemble_token_ids, output_schema
    )


def _find_rare_word_threshold(word_table: DataFrame, broadcast_bytes: int) -> int:
    """Return a count threshold such that all more frequent words fit within `broadcast_bytes`."""
    row_bytes = octet_length("word").cast("long") + 4 * size("ids") + 8
    histogram = word_table.groupBy(floor(8 * log2("n"))).agg(
        F.max("n"), F.sum(row_bytes)
    )
    for _, max_count, n_bytes in sorted(histogram.collect(), reverse=True):
        broadcast_bytes -= n_bytes
        if broadcast_bytes < 0:
            return max_count
    return 0


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each row's token `ids` with the decoded `text`, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8
    bytes become U+FFFD. Duplicate rows are preserved.

    Ids are resolved with a map-side lookup. The piece table has a fixed size and is sent to every
    task as an array indexed by id, so a row's ids keep their order and are never exploded.
    """
    spark = encoded.sparkSession
    piece_table = vocabulary.pieces()
    all_ids = spark.range(pc.max(piece_table["id"]).as_py() + 1)
    pieces_df = all_ids.join(
        broadcast(spark.createDataFrame(piece_table)), "id", "left"
    )
    pieces_by_id = sort_array(collect_list(struct("id", "piece"))).piece.cast(
        "array<string>"
    )
    row = struct("*").withField("text", lit("")).dropFields("ids").alias("row")
    rows = encoded.select(
        row, "ids", pieces_df.agg(pieces_by_id).scalar().alias("pieces")
    )
    decoded_pieces = let(
        col("pieces"),
        lambda pieces: transform("ids", lambda token_id: get(pieces, token_id)),
    )
    return unpack_rows(rows, text=make_valid_utf8(concat_ws("", decoded_pieces)))


def run_token_round_trip(
    spark: SparkSession, source: Source, tokenizer: str = ""
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 hashes of both forms.

    `tokenizer` is the path to the vocabulary file; see `Vocabulary.load` for the default.
    """
    vocabulary = Vocabulary.load(tokenizer)
    encoded = encode(read_corpus(spark, source), vocabulary)
    hashed = encoded.withColumn("ids_sha256", sha2("packed", 256)).drop("packed")
    decoded = decode(hashed, vocabulary)
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")
