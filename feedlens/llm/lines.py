"""Removing lines that repeat across a corpus, exactly or with small edits.

A normalised line has a SimHash (Charikar, 2002) of several 32-bit blocks. By the pigeonhole
principle, fingerprints that differ in fewer bits than there are blocks agree on a whole block, so
lines are joined on blocks and then verified by edit distance. Words vote in the blocks of every
line. Short and unspaced lines have too few, and get further blocks from their character n-grams.
Short lines often share those by chance, so they take their text along to the bucket of each block
that they share, where whole arrays of pairs are ruled out at once. For the other blocks, a line's
text is fetched only if it meets a line of like length.
"""

from bisect import bisect
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cached_property, partial
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_length,
    col,
    collect_list,
    collect_set,
    explode,
    lag,
    lead,
    octet_length,
    pmod,
    struct,
    zeroifnull,
)

from feedlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    combined,
    from_lists,
    iter_padded_batches,
    mixed,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from feedlens.llm.corpus import (
    Corpus,
    ScratchTable,
    annotate,
    map_slices,
    checkpoint_and_release_shuffles,
    slices,
)
from feedlens.llm.linking import BLOCK_ITEMS, linked_groups
from feedlens.llm.sharing import Occurrences, SharedOccurrences, find_shared_keys
from feedlens.llm.short_lines import (
    NEIGHBOURS,
    BigramSketches,
    allowed_edits,
    iter_candidate_pairs,
)
from feedlens.llm.words import ALPHANUMERIC, Words, window_hashes
from feedlens.operators.frames import union_by_name
from feedlens.operators.joins import lookup, salted_join, apply_bloom_filter

# For each block a word draws a lot from 0 to 7. The words with a lot under 1 vote, or else under 2,
# 4 or 8, whichever first gives so many letters. With fewer, lines would agree on function words or
# on one common phrase alone.
_QUORUMS = {1: 64, 2: 64, 4: 24}
_MOST_LETTERS_PER_WORD = 10
_FEW_VOTERS = 4
_LEAST_VARIETY, _CONTEXT_WORDS = 0.4, 4
# Below so many letters, the words that an edit leaves alone often miss the last quorum.
_ENOUGH_LETTERS = 3 * _QUORUMS[4]
_GRAM_BLOCKS_PER_BLOCK = 4
_FEWEST_SEATS, _MOST_SEATS = 2, 5
_WORDS_PER_GRID = 1 << 14
_GRAMS_PER_GRID = 1 << 16
_FIRST_IDEOGRAPH = 0x2E80
_LONGEST_SHORT = 128
# One short line in so many is counted, to find the buckets that are too crowded for one task.
_CENSUS_STEP = 64
_KEYED_BYTES, _BUCKET_BYTES = 256 << 10, 4 << 20
_BYTES_PER_ROW, _LEAST_PASS_BYTES = 32, 256 << 20
_LOOKAHEAD = 32
_COLUMNS_PER_CHECK = 8
_HAS_WORD = r"[0-9A-Za-z]|[^\x00-\x7F]"


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    return lines.flatten(), sizes_to_offsets(lines.value_lengths().to_numpy())


def normalise_lines(lines: pa.Array) -> Words:
    """The words of lines in lower case, without ASCII punctuation."""
    return Words.of(pc.utf8_lower(lines), ALPHANUMERIC)


def _count_bit_votes(votes: np.ndarray) -> list[np.ndarray]:
    """How many rows set each bit, as binary digits, the lowest first.

    One half of the rows is added to the other in place, all 32 bits at once, until one is left.
    """
    digits = [votes]
    while (rows := len(digits[0])) > 1:
        moved, carry = rows // 2, None
        for digit in digits:
            one, other = digit[:moved], digit[-moved:]
            overflow = one & other
            one ^= other
            if carry is not None:
                overflow |= one & carry
                one ^= carry
            carry = overflow
        if rows % 2:
            carry = np.concatenate([carry, np.zeros_like(carry[:1])])
        digits = [*(digit[:-moved] for digit in digits), carry]
    return [digit[0] for digit in digits]


def compute_majority_bits(votes: np.ndarray, voters: np.ndarray) -> np.ndarray:
    """Per segment of 32-bit votes, the bits set in over half of them and in at least half.

    Segments follow each other in a flat array, or run down the first axis of a grid that is padded
    with zeros. A grid is overwritten.
    """
    if votes.ndim == 1:
        grid = np.zeros((voters.max(initial=1), len(voters)), np.uint32)
        grid[
            concat_ranges(0, voters), offsets_to_segment_ids(sizes_to_offsets(voters))
        ] = votes
        votes = grid
    voters = voters.astype(np.uint32)
    over_half = np.zeros_like(voters)
    untied = -(voters & 1)
    for place, digit in enumerate(_count_bit_votes(votes), 1):
        differs = digit ^ -(voters >> place & 1)
        over_half ^= (over_half ^ digit) & differs
        untied |= differs
    return np.stack([over_half, over_half | ~untied])


def _votes_to_blocks(votes: np.ndarray, is_voter: np.ndarray) -> np.ndarray:
    """A row of blocks per line, from arrays by feature, block and line. Overwrites ``votes``.

    Ties go to the first voter or, among so few that it would decide alone, to a hash of all.
    """
    votes *= is_voter
    countdown = np.arange(len(votes), 0, -1).astype(np.min_scalar_type(len(votes)))
    flags = is_voter.view(np.uint8)
    voters = flags.sum(axis=0, dtype=countdown.dtype)
    first = len(votes) - (flags * countdown[:, None, None]).max(axis=0, keepdims=True)
    lots = mixed(np.bitwise_xor.reduce(votes).astype(np.uint64)).astype(np.uint32)
    casting = np.where(
        voters > _FEW_VOTERS, np.take_along_axis(votes, first, 0)[0], lots
    )
    over_half, half = compute_majority_bits(votes, voters)
    return (over_half | half & casting).T


def _deduplicate_features(
    lines: np.ndarray, hashes: np.ndarray, letters: np.ndarray
) -> np.ndarray:
    """Each line's features once, as 32 bits of line, 28 of hash and 4 of length."""
    features = (lines << 32 | letters).view(np.uint64)
    features |= hashes >> 36 << 4
    features.sort()
    return features[find_run_offsets(features)[:-1]]


def _extract_features(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Each line's distinct words.

    Lines that use few words over and over, like rows of figures, would all look alike, so their
    phrases count as words too.
    """
    lines = offsets_to_segment_ids(words.bounds)
    sizes = words.counts
    letters = np.minimum(words.ends - words.starts, _MOST_LETTERS_PER_WORD)
    features = _deduplicate_features(lines, hashes, letters)
    bounds = np.searchsorted(
        features, np.arange(len(words.bounds), dtype=np.uint64) << 32
    )
    monotonous = np.flatnonzero(np.diff(bounds) < _LEAST_VARIETY * sizes)
    if not len(monotonous):
        return features
    windows = np.maximum(sizes[monotonous] - _CONTEXT_WORDS + 1, 0)
    first = concat_ranges(words.bounds[monotonous], windows)
    phrases = _deduplicate_features(
        lines[first], window_hashes(hashes, first, _CONTEXT_WORDS), letters[first]
    )
    return np.insert(features, np.searchsorted(features, phrases), phrases)


def _select_voting_features(lots: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Which features vote, by feature, block and line. Those without letters are padding."""
    letters = np.repeat(letters[:, None], lots.shape[1], axis=1)
    limits = np.full(lots.shape[1:], 8, np.uint8)
    total = np.min_scalar_type(len(lots) * _MOST_LETTERS_PER_WORD)
    for limit, quorum in reversed(_QUORUMS.items()):
        heard = ((lots < limit).view(np.uint8) * letters).sum(axis=0, dtype=total)
        limits[heard >= quorum] = limit
    return (lots < limits) & (letters > 0)


def compute_simhashes(words: Words, hashes: np.ndarray, blocks: int) -> np.ndarray:
    """A row of 32-bit blocks for each line that has words, from the words' hashes.

    The projections are sparse (Li, Hastie and Church, 2006): a word votes in an eighth of the
    blocks. A few edits therefore leave some blocks untouched, where with dense projections they
    would flip bits in all. A block that would rest on too few letters hears twice as many words,
    and so on up to all.
    """
    features = _extract_features(words, hashes)
    bounds = find_run_offsets(features >> 32)
    features = features.astype(np.uint32)
    multipliers = mixed(np.arange(1, blocks + 1, dtype=np.uint64)) | 1
    fingerprints = np.empty((len(bounds) - 1, blocks), np.uint32)
    for lines, cells, is_own in iter_padded_batches(bounds, _WORDS_PER_GRID):
        hashes = features.take(cells).astype(np.uint64)
        letters = (hashes.astype(np.uint8) & 0xF) * is_own
        shape = len(cells), blocks, len(lines)
        lots = np.empty(shape, np.uint8)
        votes = np.empty(shape, np.uint32)
        for block, multiplier in enumerate(multipliers):
            if block % 8 == 0:
                hashes = mixed(hashes)
            lots[:, block] = hashes.view(np.uint8)[:, block % 8 :: 8]
            votes[:, block] = (hashes * multiplier).view("<u4")[:, 1::2]
        fingerprints[lines] = _votes_to_blocks(
            votes, _select_voting_features(lots & 7, letters)
        )
    return fingerprints


def has_few_words(words: Words) -> np.ndarray:
    """Which lines are short, or stand mostly in stretches too long to be words."""
    lengths = np.append(words.ends - words.starts, 0)
    letters, size = (
        np.add.reduceat(counted, words.bounds[:-1]) * (words.counts > 0)
        for counted in (np.minimum(lengths, _MOST_LETTERS_PER_WORD), lengths)
    )
    return (letters < _ENOUGH_LETTERS) | (2 * letters < size)


def _decode_lines(lines: pa.Array) -> list[str]:
    joined = b"\n".join([*lines.to_numpy(zero_copy_only=False).tolist(), b""])
    return joined.decode(errors="replace").split("\n")[:-1]


def _hash_ngrams(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and bounds of the padded lines' trigrams. Of ideographs, two say enough."""
    decoded = _decode_lines(lines)
    padded = f"  {'    '.join(decoded)}  ".encode("utf-32-le")
    codes = np.frombuffer(padded, "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, decoded), np.int64) + 2
    grams = (
        codes[:-2] << 42
        | codes[1:-1] << 21
        | codes[2:] * (codes[1:-1] < _FIRST_IDEOGRAPH)
    )
    seams = sizes_to_offsets(sizes + 2)[1:-1]
    hashes = mixed(np.delete(grams, np.concatenate([seams - 2, seams - 1])))
    return hashes.astype(np.uint32), sizes_to_offsets(sizes)


def compute_ngram_simhashes(lines: pa.Array, blocks: int) -> np.ndarray:
    """A row of 32-bit blocks from each normalised line's n-grams.

    A block has a few seats, and on each votes the n-gram that draws the lowest lot, so an edit
    changes only the blocks in which it wins or loses a seat. Shorter lines have fewer seats, since
    an edit takes more of their n-grams. Each block gains its seats at other lengths, so lines of
    like length have equally many in most blocks.
    """
    fingerprints = np.empty((len(lines), blocks), np.uint32)
    if not len(lines):
        return fingerprints
    grams, bounds = _hash_ngrams(lines)
    draws = (
        mixed(np.arange(1, blocks * _MOST_SEATS + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    draws = draws.reshape(blocks, -1).T
    leads = np.arange(blocks)[:, None] / blocks
    due = np.log2(np.diff(bounds)) - 1
    places = np.arange(_MOST_SEATS)[:, None, None]
    for own, cells, _ in iter_padded_batches(bounds, _GRAMS_PER_GRID):
        grid = grams.take(cells)
        lots = np.empty((*draws.shape, len(own)), np.uint32)
        for seat, multiplier in np.ndenumerate(draws):
            np.minimum.reduce(grid * multiplier, out=lots[seat])
        seats = np.clip(due[own] + leads, _FEWEST_SEATS, _MOST_SEATS).astype(np.int64)
        votes = (
            mixed(lots.ravel().astype(np.uint64)).astype(np.uint32).reshape(lots.shape)
        )
        fingerprints[own] = _votes_to_blocks(votes, places < seats)
    return fingerprints


def _strip_common_affixes(one: str, other: str) -> tuple[str, str]:
    """Two lines without their common start and end, which leaves their edit distance the same."""
    sizes = range(1, min(len(one), len(other)) + 1)
    start = bisect(sizes, False, key=lambda size: one[:size] != other[:size])
    end = bisect(
        sizes,
        False,
        hi=len(sizes) - start,
        key=lambda size: one[-size:] != other[-size:],
    )
    return one[start : len(one) - end], other[start : len(other) - end]


def edit_distance(one: str, other: str, limit: float = inf) -> int:
    """The Levenshtein distance, with a column of the table held in two integers (Myers, 1999).

    The diagonal that ends in the distance never falls, so its first value seen to exceed ``limit``
    is returned in place of a distance that must exceed it too.
    """
    other, one = sorted(_strip_common_affixes(one, other), key=len)
    where = dict.fromkeys(one + other, 0)
    for position, char in enumerate(one):
        where[char] |= 1 << position
    rows = (1 << len(one)) - 1
    rises, falls = rows, 0
    for column, char in enumerate(other):
        if column % _COLUMNS_PER_CHECK == 0:
            above = rows >> len(other) - column
            diagonal = (
                column + (rises & above).bit_count() - (falls & above).bit_count()
            )
            if diagonal > limit:
                return diagonal
        matches = where[char]
        level = (((matches & rises) + rises) ^ rises) | matches | falls
        grows = (falls | rows ^ (level | rises)) << 1 | 1
        rises = ((rises & level) << 1 | rows ^ (level | grows)) & rows
        falls = grows & level & rows
    return len(other) + rises.bit_count() - falls.bit_count()


class _LineMatcher:
    def __init__(self, similarity: Fraction, payloads: list[bytes]):
        self._lines = [payload.decode(errors="replace") for payload in payloads]
        self._lengths = np.array([len(line) for line in self._lines])
        self._allowed = allowed_edits(self._lengths, similarity)

    @cached_property
    def _sketches(self) -> BigramSketches:
        return BigramSketches(
            [line if len(line) <= _LONGEST_SHORT else "" for line in self._lines]
        )

    def plausible(self, item: int, others: np.ndarray) -> np.ndarray:
        allowed = np.maximum(self._allowed[others], self._allowed[item])
        edits = np.abs(self._lengths[others] - self._lengths[item])
        if len(others) > NEIGHBOURS and self._lengths[item] <= _LONGEST_SHORT:
            by_bigrams = self._sketches.least_edits(np.array([item]), others)[0]
            edits = np.maximum(
                edits, by_bigrams * (self._lengths[others] <= _LONGEST_SHORT)
            )
        return edits <= allowed

    def linked(self, item: int, other: int) -> bool:
        allowed = int(max(self._allowed[item], self._allowed[other]))
        return _is_within_edit_distance(self._lines[item], self._lines[other], allowed)


def _is_within_edit_distance(one: str, other: str, edits: int) -> bool:
    one, other = _strip_common_affixes(one, other)
    if max(len(one), len(other)) <= edits:
        return True
    if not passes_pigeonhole_filter(one, other, edits):
        return False
    return (
        retyping_cost(one, other) <= edits or edit_distance(one, other, edits) <= edits
    )


def passes_pigeonhole_filter(one: str, other: str, edits: int) -> bool:
    """A quick test that all lines within ``edits`` of each other pass, and few unrelated ones.

    The longer line is cut into more pieces than there are edits. An edit spoils one at most, and
    the rest stand in the shorter line, no further off than the edits can move them.
    """
    other, one = sorted((one, other), key=len)
    size = max(len(one) // (edits + 1), 1)
    excess = len(one) - len(other)
    back = (edits + excess) // 2
    ahead = (edits - excess) // 2 + size
    needed = len(one) // size - edits
    for at in range(0, len(one) - size + 1, size):
        if needed <= 0:
            break
        needed -= (
            other.find(one[at : at + size], at - back if at > back else 0, at + ahead)
            >= 0
        )
    return needed <= 0


def retyping_cost(one: str, other: str) -> int:
    """An upper bound of the edit distance: match words greedily, and retype what lies between."""
    words = other.split(" ")
    at = 0
    cost = 0
    passed = []
    count = len(words)
    for word in one.split(" "):
        if not passed and at < count and words[at] == word:
            at += 1
        elif word in (ahead := words[at : at + min(len(passed), _LOOKAHEAD) + 3]):
            skipped = ahead[: ahead.index(word)]
            cost += max(_count_chars(passed), _count_chars(skipped))
            at, passed = at + len(skipped) + 1, []
        else:
            passed.append(word)
    return cost + max(_count_chars(passed), _count_chars(words[at:]))


def _count_chars(words: list[str]) -> int:
    return len("".join(words)) + len(words)


def _lengths(words: Words) -> np.ndarray:
    """The code points of each line's words, with one space between."""
    is_character = (words.data != ord(" ")) & (words.data & 0xC0 != 0x80)
    characters = np.add.reduceat(is_character, words.text_starts, dtype=np.int32)
    return characters + np.maximum(words.counts - 1, 0)


def _fingerprint_lines(
    blocks: int, similarity: Fraction, batch: pa.RecordBatch
) -> list:
    """A row per line with words; ``node`` is a hash of the whole normalised line.

    A short line has its text, from which its n-gram blocks are drawn later. Its ``simhash`` holds
    them only if it is long enough to resemble a line that isn't short.
    """
    lines, doc_bounds = _split_lines(batch["text"])
    words = normalise_lines(lines)
    worded = np.flatnonzero(words.counts)
    hashes = words.hashes()
    bounds = sizes_to_offsets(words.counts[worded])
    nodes = np.add.reduceat(
        combined(hashes, concat_ranges(0, words.counts)), bounds[:-1]
    )
    docs = offsets_to_segment_ids(doc_bounds)[worded]
    is_spelled = has_few_words(words)[worded]
    gram_blocks = _GRAM_BLOCKS_PER_BLOCK * blocks
    spelled = np.flatnonzero(is_spelled)
    texts = normalise_lines(lines.take(worded[spelled])).joined()
    lengths = _lengths(words)[worded]
    is_short = is_spelled & (lengths <= _LONGEST_SHORT)
    is_long = is_spelled & (lengths >= ceil(similarity * (_LONGEST_SHORT + 1)))
    fingerprints = np.insert(
        compute_simhashes(words, hashes, blocks).ravel(),
        np.repeat(blocks * (np.flatnonzero(is_long) + 1), gram_blocks),
        compute_ngram_simhashes(texts.filter(is_long[spelled]), gram_blocks).ravel(),
    )
    return [
        nodes.astype(np.int64),
        batch["doc_id"].take(docs),
        worded - doc_bounds[docs],
        to_binary_array(fingerprints, sizes_to_offsets(blocks + gram_blocks * is_long)),
        texts.take(pa.array(np.cumsum(is_spelled) - 1, mask=~is_short)),
        pc.binary_length(lines).take(worded).cast(pa.int64()),
        lengths,
    ]


def _hash_block_keys(blocks: np.ndarray, values: np.ndarray) -> np.ndarray:
    return mixed((blocks << 32 | values).astype(np.uint64))


def _block_key_occurrences(batch: pa.RecordBatch) -> Occurrences:
    values = np.frombuffer(b"".join(batch["simhash"].to_pylist()), np.uint32)
    sizes = pc.binary_length(batch["simhash"]).to_numpy() // values.itemsize
    lines = offsets_to_segment_ids(sizes_to_offsets(sizes))
    blocks = concat_ranges(0, sizes)
    return _hash_block_keys(blocks, values), lines, blocks


def _ngram_key_occurrences(blocks: int, batch: pa.RecordBatch) -> Occurrences:
    values = compute_ngram_simhashes(batch["short"], _GRAM_BLOCKS_PER_BLOCK * blocks)
    lines, places = np.indices(values.shape).reshape(2, -1)
    return (
        _hash_block_keys(blocks + places, values.ravel()),
        lines,
        np.zeros_like(places),
    )


def _collect_shared_keys(occurrences: pa.Array) -> list:
    shared = SharedOccurrences.of(occurrences)
    bounds = np.searchsorted(shared.rows, np.arange(len(occurrences) + 1))
    return [to_list_array(shared.keys.astype(np.int64), bounds)]


def _filter_lines_with_shared_blocks(
    short: DataFrame, count: int, blocks: int
) -> ScratchTable:
    """Those of ``count`` short lines that share n-gram blocks, with the ``keys`` of just these."""
    expected = _GRAM_BLOCKS_PER_BLOCK * blocks * count
    shared = ScratchTable(
        find_shared_keys(
            short, "node", partial(_ngram_key_occurrences, blocks), expected
        )
    )
    keys = annotate(
        shared.rows, ["shared"], _collect_shared_keys, "keys array<long>", ["node"]
    )
    keyed = ScratchTable(keys.join(short, "node"), dictionaries=False)
    shared.drop()
    return keyed


def _explode_ngram_buckets(keyed: DataFrame) -> DataFrame:
    """Each short line once for each ``key`` of its ``keys``."""
    return keyed.select(explode("keys").alias("key"), "node", "short")


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of ``key``, a few at a time, and cut only where the key changes."""
    waiting, size = [], 0
    for batch in slices(batches, _BUCKET_BYTES):
        size += batch.nbytes
        if size >= _BUCKET_BYTES and (
            cut := find_run_offsets(batch["key"].to_numpy())[-2]
        ):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting, size, batch = [], 0, batch.slice(cut)
        waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def _find_similar_length_lines(
    buckets: np.ndarray, lengths: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """The lines whose bucket holds another of like length, in order of bucket and length."""
    places = buckets << 32 | lengths
    order = np.argsort(places)
    is_close = np.zeros(len(order) + 1, bool)
    is_close[1:-1] = np.diff(places[order]) <= allowed_edits(
        lengths[order[1:]], similarity
    )
    return order[is_close[:-1] | is_close[1:]]


def _bucket_links(
    similarity: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Enough links to connect the similar lines of each bucket, from rows in order of ``key``."""
    for rows in _iter_complete_buckets(batches):
        sizes = np.diff(find_run_offsets(rows["key"].to_numpy()))
        rows = rows.filter(np.repeat(sizes > 1, sizes))
        bounds = sizes_to_offsets(sizes[sizes > 1])
        if not len(rows):
            continue
        lines, buckets = _decode_lines(rows["short"]), offsets_to_segment_ids(bounds)
        order = _find_similar_length_lines(
            buckets, np.fromiter(map(len, lines), np.int64), similarity
        )
        if not len(order):
            continue
        bounds = find_run_offsets(buckets[order])
        buckets = offsets_to_segment_ids(bounds)
        lines, labels, links = (
            [lines[at] for at in order.tolist()],
            np.arange(len(order)),
            [],
        )
        for one, other in iter_candidate_pairs(lines, bounds, similarity, labels):
            if _is_within_edit_distance(
                lines[one], lines[other], allowed_edits(len(lines[one]), similarity)
            ):
                own = labels[bounds[buckets[one]] : bounds[buckets[one] + 1]]
                own[own == labels[one]] = labels[other]
                links.append((one, other))
        if links:
            ends = rows["node"].to_numpy()[order[np.array(links)]]
            yield pa.record_batch([ends.min(axis=1), ends.max(axis=1)], ["low", "high"])


def _link_short_lines(
    keyed: DataFrame, similarity: Fraction, block_items: int, text_bytes: int
) -> tuple[DataFrame, list[DataFrame]]:
    """The links among short lines that share an n-gram block, and the buckets left for tiles.

    Those are too crowded for one task, and come as rows of ``node`` and ``key``.
    """
    copied = F.size("keys").cast("long") * (octet_length("short") + _BYTES_PER_ROW)
    copied_bytes = keyed.agg(zeroifnull(F.sum(copied))).first()[0]
    # A pass takes as many buckets as make its shuffle about as large as the text.
    passes = max(ceil(copied_bytes / max(text_bytes, _LEAST_PASS_BYTES)), 1)
    census = _explode_ngram_buckets(keyed.filter(col("node") % _CENSUS_STEP == 0))
    tasks = max(keyed.rdd.getNumPartitions(), 1)
    counts = census.groupBy("key").count()
    crowded = lookup(counts.filter(col("count") > block_items).coalesce(tasks))
    links = [
        checkpoint_and_release_shuffles(
            _explode_ngram_buckets(keyed)
            .filter(pmod("key", passes) == turn)
            .join(crowded, "key", "anti")
            .repartition("key")
            .sortWithinPartitions("key")
            .mapInArrow(partial(_bucket_links, similarity), "low long, high long")
            .distinct()
            .coalesce(tasks)
        )
        for turn in range(passes)
    ]
    left = (
        _explode_ngram_buckets(keyed).join(crowded, "key", "semi").select("node", "key")
    )
    return union_by_name(*links), [] if crowded.isEmpty() else [left]


def _extract_bucket_rows(batch: pa.RecordBatch) -> list:
    shared = SharedOccurrences.of(batch["shared"])
    return [batch["node"].take(shared.rows), shared.keys.astype(np.int64), shared.later]


def _filter_by_similar_length(members: DataFrame, similarity: Fraction) -> DataFrame:
    """The members whose ``length`` lets them resemble another member of their ``circle``."""
    above, below = similarity.as_integer_ratio()
    length = col("length")
    in_order = Window.partitionBy("circle").orderBy("length")
    has_peer = (
        (col("count") > 1)
        | (lag(length).over(in_order) * below >= length * above)
        | (length * below >= lead(length).over(in_order) * above)
    )
    # The window sees each length once, so it stays small however many members a circle has.
    lengths = (
        members.groupBy("circle", "length").count().withColumn("has_peer", has_peer)
    )
    peered = lengths.filter("has_peer").select("circle", "length")
    return salted_join(members, peered, ["circle", "length"], "semi")


def _extract_requested_lines(batch: pa.RecordBatch) -> list:
    lines, doc_bounds = _split_lines(batch["text"])
    wanted = batch["wanted"].flatten()
    first_lines = np.repeat(doc_bounds[:-1], batch["wanted"].value_lengths().to_numpy())
    chosen = lines.take(first_lines + wanted.field("line").to_numpy())
    return [wanted.field("node"), normalise_lines(chosen).joined()]


def _rewrite_texts(texts: pa.Array, first_lines: pa.ListArray) -> list:
    lines, doc_bounds = _split_lines(texts)
    numbers, bounds = from_lists(first_lines)
    keep = ~pc.match_substring_regex(lines, _HAS_WORD).to_numpy(zero_copy_only=False)
    keep[doc_bounds[offsets_to_segment_ids(bounds)] + numbers] = True
    kept = np.flatnonzero(keep)
    kept_bounds = np.searchsorted(kept, doc_bounds)
    joined = pc.binary_join(
        to_list_array(lines.take(kept).cast(pa.string()), kept_bounds), "\n"
    )
    removed = np.diff(doc_bounds) - np.diff(kept_bounds)
    return [
        pc.if_else(texts.is_valid(), joined, None),
        np.diff(bounds) + removed,
        removed,
    ]


def _cluster_similar_lines(
    corpus: Corpus,
    distinct: DataFrame,
    similarity: Fraction,
    blocks: int,
    block_items: int,
) -> DataFrame:
    """The ``label`` of each distinct line that is linked to another."""
    fingerprints = distinct.select("node", "simhash")
    totals = F.sum(bit_length("simhash")), F.sum("size"), F.count("short")
    bits, text_bytes, short_lines = distinct.agg(*map(zeroifnull, totals)).first()
    short = distinct.filter(col("short").isNotNull()).select("node", "short")
    keyed = _filter_lines_with_shared_blocks(short, short_lines, blocks)
    links, crowded = _link_short_lines(keyed.rows, similarity, block_items, text_bytes)

    shared = ScratchTable(
        find_shared_keys(fingerprints, "node", _block_key_occurrences, bits // 32)
    )
    buckets = map_slices(
        shared.rows, _extract_bucket_rows, "node long, key long, is_later boolean"
    )
    buckets = checkpoint_and_release_shuffles(union_by_name(buckets, *crowded))
    shared.drop()
    keyed.drop()
    # The rows of crowded buckets don't say whether they are later.
    maybe_first = buckets.filter(~col("is_later").eqNullSafe(True))
    first_holders = maybe_first.groupBy("key").agg(F.min("node").alias("circle"))
    met = (
        salted_join(buckets, first_holders, ["key"]).select("circle", "node").distinct()
    )
    members = checkpoint_and_release_shuffles(
        met.join(distinct.select("node", "first", "length"), "node")
    )
    members = checkpoint_and_release_shuffles(
        _filter_by_similar_length(members, similarity)
    )
    circles = members.select("circle", "node")

    lines = collect_set(struct("node", "first.line")).alias("wanted")
    wanted = checkpoint_and_release_shuffles(members.groupBy("first.doc_id").agg(lines))
    # Most documents have no such line, and are ruled out before their text is shuffled.
    holders = apply_bloom_filter(corpus.texts, wanted.select("doc_id")).join(
        wanted, "doc_id"
    )
    texts = checkpoint_and_release_shuffles(
        map_slices(holders, _extract_requested_lines, "node long, payload binary")
    )
    return linked_groups(
        circles, texts, partial(_LineMatcher, similarity), block_items, links
    )


def _first_lines(distinct: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document, its lines that lead a group. Most lines have no link, and skip the grouping."""
    # With the same filter under both joins, they share their shuffles.
    places = distinct.select("node", "first").filter(col("node").isNotNull())
    alone = places.join(labels, "node", "anti")
    leading = (
        places.join(labels, "node").groupBy("label").agg(F.min("first").alias("first"))
    )
    firsts = union_by_name(alone.select("first"), leading.select("first"))
    return firsts.groupBy("first.doc_id").agg(
        collect_list("first.line").alias("_first_lines")
    )


def remove_repeated_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    blocks: int = 12,
    keep: Sequence[str] = (),
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Keep only the first line of each group of equal or similar lines in the whole corpus.

    Lines are compared in lower case, without ASCII punctuation and with single spaces. Two are
    linked if their fingerprints agree on one of ``blocks`` blocks and one minus their edit distance
    over the greater length is ``similarity`` or more. A group is what links connect. Its first line
    is that with the smallest ``doc_id`` and, in a tie, the smallest line number. More blocks find
    more of the heavily edited lines. Short and unspaced lines have four more for each of
    ``blocks``, from their character n-grams.

    Per document, the result has the remaining ``text``, ``n_lines`` (those with words) and
    ``n_removed``. Lines without words always stay, so null and empty texts are unchanged. Long
    lines are read whole. Rows without a ``doc_id`` are left out, and rows that share one count
    once, with their greatest text. Other columns are ignored unless named in ``keep``.
    """
    if not 0 < similarity <= 1 or not 1 <= blocks <= 32:
        raise ValueError("similarity must lie in (0, 1], and blocks between 1 and 32")
    corpus = Corpus.of(docs, keep)
    least = Fraction(similarity).limit_denominator(10_000)
    schema = "node long, doc_id long, line long, simhash binary, short binary, size long, length long"
    alike = [
        F.first(name).alias(name) for name in ("simhash", "short", "size", "length")
    ]
    distinct = ScratchTable(
        map_slices(corpus.texts, partial(_fingerprint_lines, blocks, least), schema)
        .groupBy("node")
        .agg(F.min(struct("doc_id", "line")).alias("first"), *alike),
        dictionaries=False,
    )
    labels = _cluster_similar_lines(corpus, distinct.rows, least, blocks, block_items)
    first_lines = checkpoint_and_release_shuffles(_first_lines(distinct.rows, labels))
    distinct.drop()
    return annotate(
        corpus.rows.join(first_lines, "doc_id", "left"),
        ["text", "_first_lines"],
        _rewrite_texts,
        "text string, n_lines long, n_removed long",
        ["doc_id", *keep],
    )
