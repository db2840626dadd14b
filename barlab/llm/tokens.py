"""Token ids of whole texts for tokenizers that split at white space, encoding each distinct word of a batch once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Words for which lower-casing and the split below agree with the tokenizer's own rules.
_SIMPLE = r"^[!-~À-ÖØ-öø-ÿ]*$"
#: The tokenizer's split pattern, for simple words in lower case.
_PARTS = r"('s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ a-z0-9ß-öø-ÿ]+)"


def in_runs(batch: pa.RecordBatch, texts: pa.Array, most: int = 6 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``most`` bytes of text; a longer text stands alone or ends its run.

    What a run has left unused is given back before the next, as several workers share a machine's memory.
    """
    run = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // most
    borders = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for lo, hi in zip(borders, borders[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)
            pa.default_memory_pool().release_unused()


def _encoded(tokenizer: Tokenizer, texts: pa.Array, most: int = 1_000) -> pa.ListArray:
    """Ids of each text; the tokenizer's results take far more memory than the ids, so it gets ``most`` texts at a time."""
    kind = pa.list_(pa.uint32())
    return pa.concat_arrays([pa.array([], kind), *(
        pa.array([x.ids for x in tokenizer.encode_batch_fast(texts[i : i + most].to_pylist(), add_special_tokens=False)], kind)
        for i in range(0, len(texts), most))])


def _by_piece(texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]) -> pa.ListArray:
    """Ids of texts whose ids are those of the pieces between their spaces; ``encode`` sees each distinct piece once."""
    pieces = pc.split_pattern(texts, " ")
    coded = pieces.values.dictionary_encode()
    ids = encode(coded.dictionary).take(coded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)


@lru_cache(maxsize=2)
def word_ids(path: str) -> Callable[[pa.Array], pa.ListArray]:
    """A function from an array of texts to the lists of their token ids; a null text is empty.

    ``path`` names a BPE tokenizer with word ends, which lower-cases, drops
    white space and splits at it: the ids of a text are those of its words, one
    after the other.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks fill the cores already
    whole = Tokenizer.from_file(path)
    bare = Tokenizer.from_file(path)
    bare.normalizer = None
    bare.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def of_words(words: pa.Array) -> pa.ListArray:
        simple = pc.and_not(pc.match_substring_regex(words, _SIMPLE), pc.match_substring(words, "<|"))
        parted = pc.replace_substring_regex(pc.utf8_lower(words.filter(simple)), _PARTS, r"\1 ")
        ids = pa.concat_arrays([
            _by_piece(parted, lambda parts: _encoded(bare, parts)), _encoded(whole, words.filter(pc.invert(simple)))])
        order = np.argsort(~simple.to_numpy(zero_copy_only=False), kind="stable")
        return ids.take(pa.array(np.argsort(order)))

    return lambda texts: _by_piece(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), of_words)
