"""Deobfuscate words such as "1d10t", "i d i o t", "id iot" or "idiooot" with a noisy-channel model.

The channel model maps each observed character to its candidates: a letter, a word break, or a deletion. The candidates
form a lattice, and Viterbi decoding selects the most likely path under the channel model combined with a character
language model trained on the corpus.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.words import (
    WorkerCachedFunction,
    WordCache,
    Words,
    bounds_from_sizes,
    code_points,
    apply_in_slices,
    to_list_array,
    map_texts,
    offsets_within_segments,
    segment_ids,
    find_run_bounds,
    slice_batches,
    split_words,
    segment_sum,
)

# Leetspeak substitutions: each digit or symbol maps to the letters it can represent.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "<": "c",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Channel probabilities, P(observed character | candidate), for each type of candidate.
LEET_LETTER = 0.3
SIGN_BREAK = 0.5
DIGIT_BREAK = 0.05
FILLER = 0.3
DOUBLED = 0.001
STRETCHED = 1.0
# Probabilities of a space inserted into a word, and of a literal digit or symbol in a word without letters.
SPLIT = 0.01
LITERAL_DIGIT = 0.05
LITERAL_SIGN = 0.01
READABLE_PATTERN = rf"\pL|^[{re.escape(''.join(LEET))}]+$"

NGRAM_ORDER = 5
SYMBOL_BITS = 6
NUM_HASH_BUCKETS = 4_194_301
BACKOFF_WEIGHT = 2.0
NOTHING, BREAK, END = 0, ord(" "), ord("\n")
# Marks a space between words, as opposed to a space within a run of single characters.
GAP = "\t"
PLAIN_PUNCTUATION = ".,;:?\"'"
MIN_SPACED_LETTERS = 3
DECODE_BYTES = 256 << 10


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Count the character n-grams of all alphabetic words in the corpus, hashed into `NUM_HASH_BUCKETS` buckets."""
    ngram_counts = (
        documents.select("text")
        .mapInArrow(_count_ngrams, "gram long, uses long")
        .groupBy("gram")
        .sum("uses")
    )
    buckets = [
        bucket
        for order in range(1, NGRAM_ORDER + 1)
        for bucket in _ngram_buckets(F.col("gram"), order)
    ]
    bucket_counts = ngram_counts.select(
        F.explode(F.array(*buckets)).alias("cell"), F.col("sum(uses)").alias("uses")
    )
    bucket_counts = bucket_counts.groupBy("cell").sum("uses").toArrow()
    counts = np.zeros(NUM_HASH_BUCKETS, np.float32)
    counts[bucket_counts[0].to_numpy()] = bucket_counts[1].to_numpy()
    return counts


def deobfuscate_text(
    spark: SparkSession, counts: np.ndarray, text: Column | str = "text"
) -> Column:
    """Return the most likely deobfuscated text, as lowercase words separated by single spaces.

    Null is treated as empty. A word without letters is left unchanged, unless it consists entirely of leetspeak
    characters and is more likely to be a word than literal digits or symbols.
    """
    return map_texts(WorkerCachedFunction(spark, Deobfuscator, counts), "string", text)


class Deobfuscator:
    """Callable that implements `deobfuscate_text` on Arrow arrays."""

    def __init__(self, counts: np.ndarray):
        self._counts = counts
        self._readings = WordCache(
            lambda words: apply_in_slices(self._decode, words, DECODE_BYTES)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _join_spaced_letters(_split_and_trim_words(texts))
        # Alphabetic words with no consecutive repeated letter are unambiguous and need no decoding.
        points, bounds = code_points(words.distinct)
        is_ambiguous = ~pc.utf8_is_alpha(words.distinct).to_numpy(zero_copy_only=False)
        is_ambiguous[
            segment_ids(bounds)[
                (points == np.roll(points, 1)) & (offsets_within_segments(bounds) > 0)
            ]
        ] = True
        is_ambiguous = pc.and_(
            is_ambiguous, pc.match_substring_regex(words.distinct, READABLE_PATTERN)
        )
        decoded = self._readings(words.distinct.filter(is_ambiguous))
        decoded = pc.replace_with_mask(words.distinct, is_ambiguous, decoded)

        lengths = np.diff(
            np.flatnonzero(np.append(~self._doubtful_gaps(words, decoded), True))
        )
        positions = np.flatnonzero(np.repeat(lengths > 1, lengths))
        run_bounds = bounds_from_sizes(lengths[lengths > 1])
        fragments = pc.binary_join(
            to_list_array(words.distinct.take(words.index[positions]), run_bounds), GAP
        ).dictionary_encode()
        decoded_runs = self._readings(fragments.dictionary).take(fragments.indices)
        index = words.index.copy()
        index[positions] = -1
        index[positions[run_bounds[:-1]]] = len(decoded) + np.arange(len(decoded_runs))
        return (
            Words(pa.concat_arrays([decoded, decoded_runs]), index, words.bounds)
            .where(index >= 0)
            .joined()
        )

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return log P(last symbol | context) for each n-gram, smoothing each order towards the next lower order."""
        probabilities = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for order in range(1, NGRAM_ORDER + 1):
            counts, context_counts = (
                self._counts[buckets] for buckets in _ngram_buckets(ngrams, order)
            )
            probabilities = (
                np.minimum(counts, context_counts) + BACKOFF_WEIGHT * probabilities
            ) / (context_counts + BACKOFF_WEIGHT)
        return np.log(probabilities)

    def _doubtful_gaps(self, words: Words, decoded: pa.Array) -> np.ndarray:
        """Flag each word whose preceding space may split a single word. The decoder makes the final decision.

        A word is flagged if its first letters are more likely to continue the previous word than to start a new one.
        """
        points, bounds = code_points(pc.binary_join_element_wise(decoded, " ", ""))
        symbols = encode_symbols(points)
        offsets = offsets_within_segments(bounds)
        lengths = np.diff(bounds) - 1
        ends = bounds[1:] - 1
        ngrams = _encode_ngrams(symbols, offsets)
        prefix_bounds = bounds_from_sizes(np.minimum(lengths + 1, NGRAM_ORDER - 1))
        prefix_scores = segment_sum(
            self.log_probabilities(ngrams[offsets < NGRAM_ORDER - 1]), prefix_bounds
        )
        has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
            zero_copy_only=False
        )
        left, right = np.roll(words.index, 1), words.index
        joinable = (
            has_letter[left]
            & has_letter[right]
            & (offsets_within_segments(words.bounds) > 0)
        )

        log_odds = (
            np.log(SPLIT)
            - self.log_probabilities(ngrams[ends])[left]
            - prefix_scores[right]
        )
        states = (ngrams[ends] >> SYMBOL_BITS)[left]
        (gaps,) = np.nonzero(joinable)
        for step in range(NGRAM_ORDER - 1):
            gaps = gaps[(log_odds[gaps] > 0) & (lengths[right[gaps]] > step)]
            states[gaps] = (
                states[gaps] << SYMBOL_BITS | symbols[bounds[right[gaps]] + step]
            )
            log_odds[gaps] += self.log_probabilities(states[gaps])

        # The n-gram context spans a short fragment, so the spaces on both sides are decoded jointly. If the fragment
        # contains non-letters, decoding it in isolation gives no information about those spaces.
        is_short = lengths < NGRAM_ORDER - 1
        unresolved = is_short & ~pc.utf8_is_alpha(words.distinct).to_numpy(
            zero_copy_only=False
        )
        chain_ids = np.cumsum(~(joinable & is_short[left]))
        return (
            joinable
            & (
                np.bincount(
                    chain_ids,
                    joinable & ((log_odds > 0) | unresolved[left] | unresolved[right]),
                )
                > 0
            )[chain_ids]
        )

    def _decode(self, words: pa.Array) -> pa.Array:
        """Run Viterbi decoding on all words at once, keeping the best path per state (its most recent symbols)."""
        points, bounds = code_points(pc.binary_join_element_wise(words, chr(END), ""))
        candidates, channel_scores = build_lattice(points)
        word_ids = segment_ids(bounds)
        final_scores = np.zeros(len(words))
        # A word without letters is either entirely leetspeak or not obfuscated at all.
        has_no_letters = ~pc.match_substring_regex(words, r"\pL").to_numpy(
            zero_copy_only=False
        )
        channel_scores[
            has_no_letters[word_ids] & (channel_scores[:, 2] > -np.inf), :2
        ] = -np.inf
        positions = bounds[:-1]
        states = np.zeros(len(words), np.int64)
        scores = np.zeros(len(words))
        paths, trellis = np.arange(len(words)), []
        while len(positions):
            parents, options = np.nonzero(channel_scores[positions] > -np.inf)
            positions = positions[parents]
            states = states[parents]
            outputs = candidates[positions, options]
            outputs[(outputs == BREAK) & (states % 2**SYMBOL_BITS == 0)] = NOTHING
            ngrams = states << SYMBOL_BITS | encode_symbols(outputs)
            scores = (
                scores[parents]
                + channel_scores[positions, options]
                + self.log_probabilities(ngrams) * (outputs != NOTHING)
            )
            states = np.where(
                outputs == NOTHING,
                states,
                ngrams % 2 ** (SYMBOL_BITS * (NGRAM_ORDER - 1)) * (outputs != BREAK),
            )
            keys = positions << SYMBOL_BITS * NGRAM_ORDER | states
            order = np.lexsort((-scores, keys))
            best = order[find_run_bounds(keys[order])[:-1]]
            finished = points[positions[best]] == END
            final_scores[word_ids[positions[best[finished]]]] = scores[best[finished]]
            trellis.append(
                (
                    paths[parents[best]],
                    positions[best],
                    outputs[best],
                    np.flatnonzero(finished),
                )
            )
            paths = np.flatnonzero(~finished)
            active = best[~finished]
            positions = positions[active] + 1
            states = states[active]
            scores = scores[active]

        best_paths = np.empty(0, np.int64)
        decoded_points = np.zeros(len(points), "<i4")
        for parents, positions, outputs, finished in reversed(trellis):
            best_paths = np.concatenate([best_paths, finished])
            decoded_points[positions[best_paths]], best_paths = (
                outputs[best_paths],
                parents[best_paths],
            )
        decoded_points[points == END] = END
        lines = (
            decoded_points[decoded_points != NOTHING]
            .tobytes()
            .decode("utf-32-le")
            .split(chr(END))[:-1]
        )
        decoded = pc.utf8_trim(pa.array(lines, pa.string()), " ")
        literal_scores = np.log(
            np.where(
                (points >= ord("0")) & (points <= ord("9")), LITERAL_DIGIT, LITERAL_SIGN
            )
        )
        is_literal = has_no_letters & (
            final_scores
            <= segment_sum(literal_scores * (channel_scores[:, 2] > -np.inf), bounds)
        )
        return pc.if_else(is_literal, words, decoded)


def build_lattice(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidates and their channel log probabilities (-inf if invalid), one row per observed character."""
    distinct, inverse = np.unique(points, return_inverse=True)
    width = 2 + max(map(len, LEET.values()))
    candidates = np.full((len(distinct), width), NOTHING)
    probs = np.zeros((len(distinct), width))
    for row, character in enumerate(map(chr, distinct.tolist())):
        letters = LEET.get(character, "")
        candidates[row, 1 : 2 + len(letters)] = [
            ord(character) if character.isalpha() else BREAK,
            *map(ord, letters),
        ]
        if character.isalpha() or character == chr(END):
            probs[row, 1] = 1
        elif character == GAP:
            probs[row, :2] = SPLIT, 1
        else:
            non_letter_probs = (
                (DIGIT_BREAK, DIGIT_BREAK)
                if character.isdigit()
                else (FILLER, SIGN_BREAK)
            )
            probs[row, : 2 + len(letters)] = [
                *non_letter_probs,
                *(LEET_LETTER / len(letters) for _ in letters),
            ]
    candidates = candidates[inverse]
    probs = probs[inverse]

    run_bounds = find_run_bounds(points)
    is_elongated = (np.diff(run_bounds) > 2)[segment_ids(run_bounds)]
    is_repeat = offsets_within_segments(run_bounds) > 0
    probs[:, 0] = np.maximum(
        probs[:, 0], is_repeat * np.where(is_elongated, STRETCHED, DOUBLED)
    )
    # An elongated run decodes to at most two letters. Three or more asterisks are formatting, not masked letters.
    probs[offsets_within_segments(run_bounds) > 1, 1:] = 0
    probs[is_elongated & (points == ord("*")), 2:] = 0
    return candidates, np.log(probs, out=np.full(probs.shape, -np.inf), where=probs > 0)


def encode_symbols(points: np.ndarray) -> np.ndarray:
    """Map code points to model symbols: 0 for a word break, 1-26 for a-z, and shared buckets for all other letters."""
    is_latin = (points >= ord("a")) & (points <= ord("z"))
    return np.where(is_latin, points - ord("a") + 1, 27 + points % 37) * (
        points != BREAK
    )


def _encode_ngrams(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack the n-gram ending at each symbol into an integer, given the symbol's offset within its word."""
    return sum(
        np.roll(symbols, lag) * (offsets >= lag) << SYMBOL_BITS * lag
        for lag in range(NGRAM_ORDER)
    )


def _ngram_buckets(ngram: Column | np.ndarray, order: int) -> tuple:
    """Return the hash buckets for an n-gram's last `order` symbols and for their context."""
    suffix = ngram % 2 ** (SYMBOL_BITS * order)
    context = suffix - suffix % 2**SYMBOL_BITS
    return (suffix * 16 + order) % NUM_HASH_BUCKETS, (
        context * 16 + 8 + order
    ) % NUM_HASH_BUCKETS


def _split_and_trim_words(texts: pa.Array) -> Words:
    words = split_words(texts)
    return words.rewritten(
        pc.utf8_trim(pc.utf8_lower(words.distinct), PLAIN_PUNCTUATION)
    )


def _join_spaced_letters(words: Words) -> Words:
    """Merge each run of at least `MIN_SPACED_LETTERS` single characters into one word, keeping the spaces."""
    (single_char_positions,) = np.nonzero(
        (pc.utf8_length(words.distinct).to_numpy() == 1)[words.index]
    )
    text_ids = np.searchsorted(words.bounds, single_char_positions, side="right")
    lengths = np.diff(
        find_run_bounds(
            single_char_positions - np.arange(len(single_char_positions)) + text_ids
        )
    )
    is_spaced = lengths >= MIN_SPACED_LETTERS
    positions = single_char_positions[np.repeat(is_spaced, lengths)]
    run_bounds = bounds_from_sizes(lengths[is_spaced])
    if not len(positions):
        return words
    spaced_words = Words(words.distinct, words.index[positions], run_bounds).joined()
    vocabulary = pa.concat_arrays([words.distinct, spaced_words, pa.array([""])])
    index = words.index.copy()
    index[positions] = len(vocabulary) - 1
    index[positions[run_bounds[:-1]]] = len(words.distinct) + np.arange(
        len(run_bounds) - 1
    )
    return Words(vocabulary, index, words.bounds).rewritten(vocabulary)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = _split_and_trim_words(batch["text"])
        is_alpha = pc.utf8_is_alpha(words.distinct).to_numpy(zero_copy_only=False)
        word_counts = np.bincount(words.index, minlength=len(is_alpha))[is_alpha]
        points, bounds = code_points(
            pc.binary_join_element_wise(words.distinct.filter(is_alpha), " ", "")
        )
        ngrams = _encode_ngrams(encode_symbols(points), offsets_within_segments(bounds))
        ngram_counts = pa.table(
            {"gram": ngrams, "uses": word_counts[segment_ids(bounds)]}
        )
        batch_totals = ngram_counts.group_by("gram", use_threads=False).aggregate(
            [("uses", "sum")]
        )
        yield from batch_totals.rename_columns({"uses_sum": "uses"}).to_batches()
