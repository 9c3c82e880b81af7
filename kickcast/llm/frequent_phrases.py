"""All frequent phrases of a corpus with their exact counts, by SON partitioning (Savasere et al. 1995).

Every word opens a window of the words that follow it, and a phrase occurs wherever it begins a window. The windows
are dealt into shards. Each shard is mined completely at a support that is lowered in proportion, so a phrase that is
frequent overall is frequent in some shard. The union of these candidates is then counted over all texts.

A support is a fixed count. Shards that were plain slices of the corpus would therefore, once there are more of them
than that count, call every phrase frequent. So windows are first classed by a hash of their first two words, which
keeps a phrase within one class, and each class is cut into shards of its own. Classes multiply with the corpus, and
both the size of a shard and its local support stay level. Only the class of a very common pair needs more shards.

Shards are mined on 64-bit signatures of the windows. Signatures that collide can only add candidates; the final
count compares the words themselves.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.functions.hashing import GOLDEN, mix
from kickcast.llm import hash_filter, words
from kickcast.llm.arrays import binary_column, by_size, offsets_of, run_offsets
from kickcast.llm.buckets import RECORDS_PER_BUCKET, Fields, Layout, bucket_of
from kickcast.llm.corpus import part_count, saved, text_bytes, tune_for_text

UNKNOWN_LANGUAGE = "und"
# The bytes that end a piece of text, which no phrase crosses, and those that part its words.
PIECE_ENDS, WORD_GAPS = b".,;:!?\n\v\f\r", b" \t"

_IS_PIECE_END = bytes(value in PIECE_ENDS for value in range(256))
_IS_IN_WORD = bytes(value not in PIECE_ENDS + WORD_GAPS for value in range(256))
_BYTES_PER_WINDOW = 7
# Bounds the table of shards per class, which every task gets, to 8 MB.
_MAX_CLASSES = 1 << 20
# A signature's lowest bits are shared among the words after the second; the others stand for the first two.
_TAIL_BITS = 39
# A text is dealt to shards in stretches of so many words, so that a very long one fills none.
_STRETCH_WORDS = 1024
_LONGEST_PHRASE = 10
_LAYOUT = Layout(signature=np.uint64, shard=np.uint32)


class MiningSettings(NamedTuple):
    """The support and the longest phrase; and the size and least number of a class's shards, which change no result."""

    min_count: int = 100
    max_words: int = 5
    shard_windows: int = RECORDS_PER_BUCKET
    min_shards: int = 4

    @property
    def word_bits(self) -> int:
        """The bits of a signature for each word after the second. All are 0 where the piece has ended."""
        return _TAIL_BITS // max(self.max_words - 2, 2)

    def unused_bits(self, n_words: int) -> np.uint64:
        """How many low bits of a signature lie beyond its first ``n_words``."""
        return np.uint64(_TAIL_BITS - (n_words - 2) * self.word_bits)

    def reaches(self, signatures: np.ndarray, n_words: int) -> np.ndarray:
        """Which windows hold ``n_words``, three or more, before their piece ends."""
        return (
            signatures >> self.unused_bits(n_words)
            & np.uint64((1 << self.word_bits) - 1)
            > 0
        )


class _Windows(NamedTuple):
    """A batch's words with the row of each, and for every window its first word, its class and its signature."""

    words: words.Words
    rows: np.ndarray
    firsts: np.ndarray
    classes: np.ndarray
    signatures: np.ndarray


def count_frequent(
    docs: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Per ``lang``, each ``phrase`` of up to ``max_words`` with a ``count`` of ``min_count`` or more, and ``n_words``.

    Single words are included, and the empty phrase counts all words of its language. A to Z are read in lower case,
    and occurrences may overlap. Texts of any length are read whole, and null or empty ones add nothing. Every row
    counts, repeated or not: ``doc_id`` only spreads the work and may be null. A null or absent ``lang`` is ``und``.
    Other columns are ignored, and no rows give no rows.
    """
    if not 2 <= settings.max_words <= _LONGEST_PHRASE or min(settings) < 1:
        raise ValueError(
            f"phrases have 2 to {_LONGEST_PHRASE} words and all settings are positive, unlike {settings}"
        )
    texts = _texts(docs)
    n_windows = text_bytes(texts) // _BYTES_PER_WINDOW
    per_class = settings.min_shards * settings.shard_windows
    n_classes = min(part_count(docs.sparkSession, n_windows, per_class), _MAX_CLASSES)
    candidates = saved(
        _candidates(texts, _plan_shards(texts, n_classes, settings), settings),
        "phrase-candidates",
    )
    count = partial(
        _count_candidates,
        hash_filter.build(candidates, bits_per_key=64),
        n_classes,
        settings,
    )
    counted = texts.mapInArrow(
        count, "lang string, phrase string, n_words int, count long"
    )
    totals = counted.groupBy("lang", "phrase", "n_words").agg(
        F.sum("count").alias("count")
    )
    return saved(totals.where(F.col("count") >= settings.min_count), "frequent-phrases")


def _texts(docs: DataFrame) -> DataFrame:
    tune_for_text(docs.sparkSession)
    lang = F.coalesce(
        F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None),
        F.lit(UNKNOWN_LANGUAGE),
    )
    return docs.select(
        "text",
        lang.alias("lang"),
        F.xxhash64(lang).alias("salt"),
        F.xxhash64("doc_id").alias("lot"),
    )


def _plan_shards(
    texts: DataFrame, n_classes: int, settings: MiningSettings
) -> Broadcast:
    """The number of each class's first shard, followed by the number of all shards."""

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(n_classes, np.int64)
        for batch in by_size(batches, "text"):
            np.add.at(
                sizes,
                _windows(batch, n_classes, settings._replace(max_words=2)).classes,
                1,
            )
        yield pa.record_batch(
            {"class": np.flatnonzero(sizes), "size": sizes[sizes > 0]}
        )

    counted = texts.mapInArrow(count_windows, "class long, size long")
    found = counted.groupBy("class").agg(F.sum("size").alias("size")).toArrow()
    sizes = np.zeros(n_classes, np.int64)
    sizes[found["class"].to_numpy()] = found["size"].to_numpy()
    n_shards = np.maximum(-(-sizes // settings.shard_windows), settings.min_shards)
    return texts.sparkSession.sparkContext.broadcast(offsets_of(n_shards))


def _candidates(
    texts: DataFrame, plan: Broadcast, settings: MiningSettings
) -> DataFrame:
    """The union of all shards' frequent phrases, less those that the other shards cannot bring up to the support."""
    n_shards = int(plan.value[-1])
    dealt = texts.mapInArrow(partial(_deal_windows, plan, settings), _LAYOUT.schema)
    numbers = texts.sparkSession.range(n_shards).mapInArrow(
        _number_shards, _LAYOUT.schema
    )
    mine = partial(_mine_shard, plan, settings)
    local = _LAYOUT.reduce(
        dealt.union(numbers), n_shards, mine, "key long, surplus long, unreported long"
    )
    bounds = local.groupBy("key").agg(
        (F.sum("surplus") + F.max("unreported")).alias("at_most")
    )
    return bounds.where(F.col("at_most") >= settings.min_count).select("key")


def _windows(
    batch: pa.RecordBatch, n_classes: int, settings: MiningSettings
) -> _Windows:
    found = words.split(pc.ascii_lower(batch["text"]), _IS_IN_WORD)
    size = len(found.starts)
    rows = np.repeat(np.arange(len(batch)), np.diff(found.offsets))
    goes_on = np.arange(size + settings.max_words) < size
    goes_on[found.offsets] = False
    goes_on[
        found.starts.searchsorted(np.flatnonzero(_marked(found.data, _IS_PIECE_END)))
    ] = False

    hashes = np.concatenate(
        [words.hashes(found), np.zeros(settings.max_words, np.uint64)]
    )
    pairs = mix(
        hashes[:size] * GOLDEN
        + hashes[1 : size + 1]
        + batch["salt"].to_numpy().view(np.uint64)[rows]
    )
    codes = np.maximum(hashes >> np.uint64(64 - settings.word_bits), 1)
    signatures = pairs << np.uint64(_TAIL_BITS)
    is_open = goes_on[1 : size + 1]
    firsts = np.flatnonzero(is_open)
    for ahead in range(2, settings.max_words):
        is_open = is_open & goes_on[ahead : size + ahead]
        signatures |= codes[ahead : size + ahead] * is_open << settings.unused_bits(
            ahead + 1
        )
    return _Windows(
        found, rows, firsts, bucket_of(pairs[firsts], n_classes), signatures[firsts]
    )


def _marked(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


def _keys(prefixes: np.ndarray, classes: np.ndarray, n_words: int) -> np.ndarray:
    """What stands for a phrase among the candidates of all classes."""
    return mix(
        mix(prefixes) + (classes.astype(np.uint64) * _LONGEST_PHRASE + n_words) * GOLDEN
    ).view(np.int64)


def _deal_windows(
    plan: Broadcast, settings: MiningSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_shards = np.diff(plan.value)
    for batch in by_size(batches, "text"):
        found, rows, firsts, classes, signatures = _windows(
            batch, len(n_shards), settings
        )
        rows = rows[firsts]
        stretches = (
            batch["lot"].to_numpy()[rows]
            + (firsts - found.offsets[rows]) // _STRETCH_WORDS
        )
        lots = (mix(stretches.view(np.uint64)) >> np.uint64(32)).view(np.int64)
        shards = plan.value[classes] + (lots * n_shards[classes] >> 32)
        yield _LAYOUT.pack(
            shards.astype(np.min_scalar_type(plan.value[-1])), signature=signatures
        )


def _number_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _LAYOUT.pack(batch["id"].to_numpy(), shard=batch["id"].to_numpy())


def _mine_shard(
    plan: Broadcast, settings: MiningSettings, fields: Fields
) -> pa.RecordBatch:
    """Every phrase that reaches the local support, found by lengthening only the windows whose beginning does.

    A shard may hold one less than that support without reporting a phrase. ``unreported`` is that allowance over all
    shards of the class, and ``surplus`` is what this shard holds beyond its own.
    """
    own_class = plan.value.searchsorted(fields["shard"], "right") - 1
    n_shards = int((plan.value[own_class + 1] - plan.value[own_class])[0])
    local_support = -(-settings.min_count // n_shards)
    signatures = np.sort(fields["signature"])
    keys = []
    surpluses = []
    for n_words in range(2, settings.max_words + 1):
        unused = settings.unused_bits(n_words)
        if n_words > 2:
            signatures = signatures[settings.reaches(signatures, n_words)]
        offsets = run_offsets(signatures >> unused)
        counts = np.diff(offsets)
        is_frequent = counts >= local_support
        keys.append(
            _keys(signatures[offsets[:-1][is_frequent]] >> unused, own_class, n_words)
        )
        surpluses.append(counts[is_frequent] - (local_support - 1))
        signatures = signatures[np.repeat(is_frequent, counts)]
    found = {"key": np.concatenate(keys), "surplus": np.concatenate(surpluses)}
    return pa.record_batch(
        found
        | {"unreported": np.full(len(found["key"]), n_shards * (local_support - 1))}
    )


def _count_candidates(
    candidates: Broadcast,
    n_classes: int,
    settings: MiningSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Each batch's count of every word and candidate. A phrase is numbered by its beginning and its last word."""
    for batch in by_size(batches, "text"):
        found, rows, firsts, classes, signatures = _windows(batch, n_classes, settings)
        spelt = binary_column(
            found.data[_marked(found.data, _IS_IN_WORD)],
            offsets_of(found.stops - found.starts),
        )
        coded = spelt.dictionary_encode()
        langs = batch["lang"].dictionary_encode()
        vocabulary = coded.dictionary.view(pa.string())
        word_numbers = coded.indices.to_numpy()
        places = np.arange(len(rows))
        numbers = langs.indices.to_numpy()[rows]
        phrases = pa.record_batch(
            {"lang": langs.dictionary, "phrase": pa.repeat("", len(langs.dictionary))}
        )
        yield _tallied(phrases, 0, numbers)
        for n_words in range(1, settings.max_words + 1):
            if n_words > 1:
                keys = _keys(
                    signatures >> settings.unused_bits(n_words), classes, n_words
                )
                passed = hash_filter.passing(candidates, keys)
                if n_words > 2:
                    # The filter passes some keys by chance, among them those of windows that have ended.
                    passed = passed[settings.reaches(signatures[passed], n_words)]
                kept = firsts[passed] if n_words == 2 else passed
                places = places[kept]
                numbers = numbers[kept]
                classes = classes[passed]
                signatures = signatures[passed]
            longer = pa.array(
                numbers.astype(np.int64) << 32 | word_numbers[places + n_words - 1]
            ).dictionary_encode()
            distinct = longer.dictionary.to_numpy()
            numbers = longer.indices.to_numpy()
            phrases = phrases.take(distinct >> 32)
            last_words = vocabulary.take(distinct & 0xFFFFFFFF)
            joined = pc.binary_join_element_wise(
                phrases["phrase"], last_words, " " if n_words > 1 else ""
            )
            phrases = phrases.set_column(1, "phrase", joined)
            yield _tallied(phrases, n_words, numbers)


def _tallied(
    phrases: pa.RecordBatch, n_words: int, numbers: np.ndarray
) -> pa.RecordBatch:
    sized = phrases.append_column(
        "n_words", pa.array(np.full(len(phrases), n_words, np.int32))
    )
    return sized.append_column(
        "count", pa.array(np.bincount(numbers, minlength=len(phrases)))
    )
