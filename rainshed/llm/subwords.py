"""Bag-of-n-grams features (hashed character n-grams) for the language and toxicity classifiers."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of bytes processed at a time. Longer texts are split into chunks.
_CHUNK_SIZE = 1_000_000
_CHUNK_PATTERN = re.compile(rf".{{1,{_CHUNK_SIZE}}}\S{{0,1000}}", re.DOTALL)
_BOUNDARY = ord(" ")
# The 32-bit FNV prime, and the Fibonacci hashing multiplier (2^32 divided by the golden ratio).
_PRIME = np.uint32(16777619)
_SCATTER = np.uint32(2654435769)


@dataclass(frozen=True)
class Bags:
    """N-gram counts for a batch of texts, stored as two sparse matrices: texts x tokens and tokens x buckets.

    This way, n-grams are extracted only once per distinct token.
    """

    n_texts: int
    n_tokens: int
    use_text: np.ndarray
    use_token: np.ndarray
    gram_token: np.ndarray
    gram_bucket: np.ndarray
    sizes: np.ndarray

    def means(self, tables: np.ndarray) -> np.ndarray:
        """Average each table of per-bucket weights over each text's n-grams. Texts without n-grams get 0."""
        per_token = (
            np.bincount(self.gram_token, table[self.gram_bucket], self.n_tokens)
            for table in tables
        )
        sums = [
            np.bincount(self.use_text, values[self.use_token], self.n_texts)
            for values in per_token
        ]
        return np.reshape(sums, (len(tables), self.n_texts)) / np.maximum(self.sizes, 1)

    def gradient(self, grad_means: np.ndarray, num_buckets: int) -> np.ndarray:
        """Backpropagate the loss gradient from the per-text means to the weight table."""
        per_token = np.bincount(
            self.use_token,
            (grad_means / np.maximum(self.sizes, 1))[self.use_text],
            self.n_tokens,
        )
        return np.bincount(self.gram_bucket, per_token[self.gram_token], num_buckets)

    def buckets_by_text(self) -> Iterator[np.ndarray]:
        buckets_by_token = self.gram_bucket[np.argsort(self.gram_token, kind="stable")]
        lengths = np.bincount(self.gram_token, minlength=self.n_tokens)
        ends = lengths.cumsum()
        for tokens in np.split(
            self.use_token, np.searchsorted(self.use_text, np.arange(1, self.n_texts))
        ):
            offsets = np.repeat(
                ends[tokens] - lengths[tokens].cumsum(), lengths[tokens]
            )
            yield buckets_by_token[offsets + np.arange(len(offsets))]

    def only(self, buckets: np.ndarray) -> "Bags":
        """Filter and reindex the bags for tables that store only the given sorted buckets and are 0 elsewhere."""
        ngram_mask = np.isin(self.gram_bucket, buckets)
        filtered = self._part(
            np.isin(self.use_token, self.gram_token[ngram_mask]), ngram_mask
        )
        return replace(
            filtered, gram_bucket=np.searchsorted(buckets, filtered.gram_bucket)
        )

    def of_texts(self, text_mask: np.ndarray) -> "Bags":
        """Return a copy in which the bags of unselected texts are empty, to avoid computing on them."""
        occurrence_mask = text_mask[self.use_text]
        return self._part(
            occurrence_mask, np.isin(self.gram_token, self.use_token[occurrence_mask])
        )

    def _part(self, occurrence_mask: np.ndarray, ngram_mask: np.ndarray) -> "Bags":
        return replace(
            self,
            use_text=self.use_text[occurrence_mask],
            use_token=self.use_token[occurrence_mask],
            gram_token=self.gram_token[ngram_mask],
            gram_bucket=self.gram_bucket[ngram_mask],
        )


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes the character n-grams of lowercased words, padded with boundary markers, into 2^`bits` buckets.

    Words consist of letters and combining marks. Any other character is a word boundary.
    """

    shortest: int
    longest: int
    bits: int

    def bags(self, texts: pa.Array) -> Bags:
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        text_ids = np.repeat(np.arange(len(texts)), tokens.value_lengths().to_numpy())
        token_ids = encoded.indices.to_numpy().astype(np.intp)
        n_tokens = len(encoded.dictionary)
        gram_token, gram_bucket = self._grams(pc.utf8_lower(encoded.dictionary))
        ngram_counts = np.bincount(
            text_ids, np.bincount(gram_token, minlength=n_tokens)[token_ids], len(texts)
        )
        return Bags(
            len(texts),
            n_tokens,
            text_ids,
            token_ids,
            gram_token,
            gram_bucket,
            ngram_counts,
        )

    def _grams(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token index and hash bucket of every n-gram in the vocabulary."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                [0, len(vocabulary)], vocabulary.cast(pa.string())
            ),
            " ",
        )
        codepoints = np.frombuffer(
            f" {joined[0].as_py()} ".encode("utf-32-le"), np.uint32
        )
        token_ids = np.cumsum(codepoints == _BOUNDARY, dtype=np.int32) - 1
        is_letter = np.bincount(codepoints) > 0
        is_letter[is_letter] = [
            unicodedata.category(chr(code))[0] in "LM"
            for code in np.flatnonzero(is_letter)
        ]
        letter_mask = is_letter[codepoints]
        codepoints = np.where(letter_mask, codepoints, np.uint32(_BOUNDARY))

        tokens = []
        buckets = []
        hashes = codepoints
        valid_mask = letter_mask
        for length in range(1, self.longest + 1):
            if length > 1:
                hashes = hashes[:-1] * _PRIME + codepoints[length - 1 :]
                inner_mask = letter_mask[length - 2 : -1]
                valid_mask = (
                    inner_mask | letter_mask[1:]
                    if length == 2
                    else valid_mask[:-1] & inner_mask
                )
            if length >= self.shortest:
                tokens.append(token_ids[: len(valid_mask)][valid_mask])
                buckets.append(
                    (hashes[valid_mask] * _SCATTER) >> np.uint32(32 - self.bits)
                )
        return np.concatenate(tokens, dtype=np.intp), np.concatenate(
            buckets, dtype=np.intp
        )

    def batches(self, texts: pa.Array) -> Iterator[tuple[slice, "Bags | LongBag"]]:
        """Split the texts into size-limited batches and yield each batch's row slice and bags."""
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        ends, start = np.cumsum(sizes), 0
        while start < len(texts):
            stop = int(
                np.searchsorted(
                    ends, ends[start] - sizes[start] + _CHUNK_SIZE, side="right"
                )
            )
            rows = slice(start, max(stop, start + 1))
            yield rows, (
                self.bags(texts[rows])
                if stop > start
                else ChunkedBag(self, texts[start].as_py())
            )
            start = rows.stop


@dataclass(frozen=True)
class ChunkedBag:
    """The bag of a single text whose n-grams are too many to hold in memory. It is aggregated chunk by chunk."""

    subwords: SubwordHasher
    text: str

    def means(self, tables: np.ndarray) -> np.ndarray:
        sums, ngram_count = np.zeros((len(tables), 1)), 0
        for chunk in _CHUNK_PATTERN.finditer(self.text):
            bag = self.subwords.bags(pa.array([chunk[0]]))
            sums = sums + bag.means(tables) * bag.sizes
            ngram_count = ngram_count + bag.sizes[0]
        return sums / max(ngram_count, 1)
