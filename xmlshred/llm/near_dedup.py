"""Find documents that are copies of each other but for small edits.

Each text is sketched several times: of its runs of four words, each labelled
with how often it occurred before, the few with the smallest hashes are taken and
listed in text order. Two texts with equal sketches are likely to be a short edit
apart, and rearranged texts are not. Texts that share a sketch are compared by an
alignment that stays near the diagonal, and verified links join into classes. Of the
texts that share a sketch, one is compared with all others, then one of those that are
still apart from it, and so on for a few rounds, which join most copies. Of the pairs that
are then still apart, those are compared that have enough words in common by a bound on
counts, which never misses a link: few are left, also where many unrelated texts have a
passage in common.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .tables import discard, stage, without
from .words import mix, runs_of, slices, words_of

_U = np.uint64
RUN, SIMILARITY = 4, 0.8
#: So many that of texts with a fifth of their words replaced, the least similar ones that are links, about 95% share a sketch.
SKETCHES, MINIMA = 48, 2
ROUNDS = 3
#: Words are counted in so many bins, up to so many in each.
BINS, LEVELS = 1024, 2
#: Texts of one group that a task holds at a time are about twice as many.
BLOCK = 2000


def sketch(words: np.ndarray, sketches: int, minima: int, run: int = RUN) -> np.ndarray:
    """Order-min-hash values of a text, given its words' hashes."""
    runs = runs_of(words, run) if len(words) > run else runs_of(words, len(words))
    order = np.argsort(runs, kind="stable")
    in_order = runs[order]
    fresh = np.concatenate([[True], in_order[1:] != in_order[:-1]])
    if not fresh.all():  # label the repeats
        at = np.arange(len(runs))
        earlier = np.empty(len(runs), np.uint64)
        earlier[order] = at - np.maximum.accumulate(np.where(fresh, at, 0))
        runs = mix(runs + earlier * _U(0x9E3779B97F4A7C15))
    out = np.empty(sketches, np.uint64)
    salts = mix(np.arange(1, sketches + 1, dtype=np.uint64))
    step = max(1, (1 << 20) // len(runs))
    for a in range(0, sketches, step):
        salt = salts[a:a + step, None]
        value = (runs[None, :] ^ salt) * (mix(salt) | _U(1))
        picked = []
        for _ in range(min(minima, len(runs))):
            least = value.argmin(1)
            picked.append(least)
            value[np.arange(len(value)), least] = _U(2**64 - 1)
        h = salt[:, 0].copy()
        for column in np.sort(np.array(picked), axis=0):
            h = mix(h * _U(31) + runs[column])
        out[a:a + step] = h
    return out


def similarity(a: list, b: list, least: float = SIMILARITY) -> float:
    """Twice the words that an alignment pairs up, by the words of both texts; 0 if below ``least``.

    Bits stand for positions in ``a``. Only positions that an alignment of the
    wanted similarity can reach from the diagonal are looked at."""
    total = len(a) + len(b)
    if not total or 2 * min(len(a), len(b)) < least * total or 2 * (Counter(a) & Counter(b)).total() < least * total:
        return 0.0
    head = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[head:], b[head:]
    tail = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    reach = int((1 - least) * total) + 1
    where: dict[object, int] = defaultdict(int)
    for i, x in enumerate(a):
        where[x] |= 1 << i
    every = (1 << len(a)) - 1
    band, free = (1 << (2 * reach + 1)) - 1, every
    for j, y in enumerate(b):
        near = band << (j - reach) if j >= reach else band >> (reach - j)
        if hit := free & where.get(y, 0) & near:
            free = ((free + hit) | (free - hit)) & every
    found = 2 * (head + tail + len(a) - free.bit_count()) / total
    return found if found >= least else 0.0


def word_counts(words: np.ndarray) -> bytes:
    """Which bins hold at least one, two, ... of a text's words, given their hashes."""
    counts = np.bincount((words % _U(BINS)).astype(np.int64), minlength=BINS)
    return np.packbits(np.concatenate([counts > k for k in range(LEVELS)])).tobytes()


def may_be_similar(counts: list[np.ndarray], sizes: list[np.ndarray], least: float) -> np.ndarray:
    """For two lists of texts, a matrix that is false where :func:`similarity` is surely below ``least``.

    ``counts`` holds :func:`word_counts` as rows of zeros and ones. Words beyond the highest
    level are taken to be common to both texts, as far as both have any."""
    (x, y), (m, n) = counts, sizes
    common = x @ y.T + np.minimum((m - x.sum(1))[:, None], n - y.sum(1))
    return 2 * np.minimum(common, np.minimum(m[:, None], n)) >= least * (m[:, None] + n) - 1e-6


def keep_first(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each class that :func:`near_duplicates` finds. Of rows
    that repeat both ``doc_id`` and text, one stays."""
    keyed = _keyed(docs)
    kept = _classes(keyed, **options).where(F.col("head") == F.col("text_key")).select("text_key", F.col("least_id").alias("doc_id"))
    alone = keyed.where(F.col("text_key").isNull())
    return (_with_text(keyed, kept).union(alone).dropDuplicates(["doc_id", "text_key"])
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with ``class_id``, ``n_links`` and ``is_first``.

    ``class_id`` is the smallest ``doc_id`` of a class, ``n_links`` the verified
    links of the document's text to different texts, and ``is_first`` marks one
    document of each class. Equal texts are one class without being compared.
    Documents whose text is null stand alone. Texts of under five words are one
    run. If a class has no ``doc_id``, its ``class_id`` is null. Rows that repeat
    both ``doc_id`` and text are one document: all of them are marked alike.

    Not every pair in a class is compared, so ``n_links`` counts the links that were needed
    to find the class. Options: the ``least`` similarity, the number of ``sketches``, the
    ``minima`` in each, and the ``rounds`` of comparisons."""
    docs = without(docs, "class_id", "n_links", "is_first")
    keyed = _keyed(docs)
    classes = _classes(keyed, **options).withColumnRenamed("text_key", "key")
    alone = F.col("text_key").isNull()
    first = (F.col("head") == F.col("text_key")) & F.col("least_id").eqNullSafe(F.col("doc_id"))
    return keyed.join(classes, F.col("text_key") == F.col("key"), "left").select(
        *[keyed[f"`{c}`"] for c in docs.columns],
        F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), (alone | first).alias("is_first"))


def _keyed(docs: DataFrame) -> DataFrame:
    return without(docs, "text_key", "key", "head", "least_id").withColumn("text_key", F.unhex(F.md5("text")))


def _with_text(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``keyed`` that ``wanted`` names by ``text_key`` and ``doc_id``. Both
    are matched, so the copies of a very common text don't meet in one task."""
    wanted = wanted.select(F.col("text_key").alias("k"), F.coalesce("doc_id", F.lit(-1 << 63)).alias("i"))
    return keyed.join(wanted, (F.col("text_key") == F.col("k")) & (F.coalesce("doc_id", F.lit(-1 << 63)) == F.col("i")), "left_semi")


def _classes(keyed: DataFrame, least: float = SIMILARITY, sketches: int = SKETCHES, minima: int = MINIMA,
             rounds: int = ROUNDS) -> DataFrame:
    """For each text: its smallest ``least_id``, links, and the ``class_id`` and first text (``head``) of its class."""
    first = stage(keyed.where(F.col("text_key").isNotNull()).groupBy("text_key").agg(F.min("doc_id").alias("least_id")), "near-ids")
    links, classes = _links(keyed, first, least, sketches, minima, rounds)
    degree = links.select(F.explode(F.array("a", "b")).alias("text_key")).groupBy("text_key").agg(F.count("*").alias("n_links"))
    texts = stage(first.join(classes, "text_key", "left").join(degree, "text_key", "left")
                  .withColumn("class", F.coalesce("class", "text_key")), "near-texts")
    # written, so that both sides of the join are shuffled and Spark can split a very large class
    heads = stage(texts.groupBy("class").agg(F.min(F.struct(F.col("least_id").isNull(), "least_id", "text_key")).alias("least")), "near-heads")
    return stage(texts.join(heads, "class").select(
        "text_key", "least_id", "n_links", F.col("least.least_id").alias("class_id"), F.col("least.text_key").alias("head")), "near-classes")


def _links(keyed: DataFrame, first: DataFrame, least: float, sketches: int, minima: int, rounds: int) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a``, ``b`` of digests of different texts that are similar, and the ``class``
    of each linked text. ``first`` has a ``doc_id`` for each text, where the text is read.

    In each round one text of every group with the same sketch, its hub, is compared with
    the texts of the group that are in other classes. It is the text that shares most
    sketches, so mostly the one that others were copied from; later hubs come from classes
    that had none. Then all pairs of a group that are still in different classes are compared,
    save those that :func:`may_be_similar` rules out."""
    texts = keyed.select("doc_id", "text_key", "text").where(F.col("text_key").isNotNull())
    members = _sharing(texts, sketches, minima)
    was_hub = F.lit(False)
    compared = stage(_with_text(texts, members.select("text_key").distinct().join(first, "text_key").withColumnRenamed("least_id", "doc_id"))
                     .groupBy("text_key").agg(F.first("text").alias("text")), "near-compared")

    def verified(batches):
        for batch in batches:
            a, b = (batch.column(c).cast(pa.large_binary()).to_pylist() for c in ("text_a", "text_b"))
            ok = pa.array([similarity(x.split(), y.split(), least) > 0 for x, y in zip(a, b)], pa.bool_())
            yield batch.filter(ok).select(["a", "b"])

    def compare(pairs: DataFrame, tried: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        pairs = stage(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "near-pairs")
        found = stage(pairs.join(compared.select(F.col("text_key").alias("a"), F.col("text").alias("text_a")), "a")
                      .join(compared.select(F.col("text_key").alias("b"), F.col("text").alias("text_b")), "b")
                      .select("a", "b", "text_a", "text_b").mapInArrow(verified, "a binary, b binary"), "near-links")
        return found, pairs if tried is None else tried.union(pairs)

    links = tried = None
    classes = stage(compared.select("text_key", F.col("text_key").alias("class")), "near-labels")
    for _ in range(rounds):
        had = members.join(classes, "text_key").withColumn("was_hub", was_hub)
        each = had.groupBy("value", "class").agg(F.max(F.struct("weight", "text_key", "class", "size")).alias("top"), F.max("was_hub").alias("used"))
        hubs = (each.groupBy("value").agg(F.count("*").alias("n"), F.max(F.when(~F.col("used"), F.col("top"))).alias("hub"))
                .where("n > 1").select("value", "hub"))
        met = stage(had.join(hubs, "value"), "near-met")
        shorter, longer = F.least("size", "hub.size"), F.greatest("size", "hub.size")
        found, tried = compare(met.where((F.col("class") != F.col("hub.class")) & (2 * shorter >= least * (shorter + longer)))
                               .select(F.least("text_key", "hub.text_key").alias("a"), F.greatest("text_key", "hub.text_key").alias("b")).distinct(), tried)
        links = found if links is None else links.union(found)
        classes = _merged(classes, found)
        discard(members)
        members = stage(met.select("value", "text_key", "size", "weight", (F.col("was_hub") | F.col("text_key").eqNullSafe(F.col("hub.text_key"))).alias("was_hub")), "near-members")
        was_hub = F.col("was_hub")
        discard(met)
    rest = _still_apart(members.join(classes, "text_key"), compared, least)
    found, _ = compare(rest, tried)
    links = found if links is None else links.union(found)
    classes = _merged(classes, found)
    discard(members, compared)
    return links, classes


def _still_apart(members: DataFrame, compared: DataFrame, least: float) -> DataFrame:
    """Pairs ``a``, ``b`` of texts that share a ``value``, are in different classes and may be similar.

    A large group is cut into blocks, and each task holds two of them."""

    def counted(batches):
        for whole in batches:
            for batch in slices(whole):
                words = words_of(batch.column("text"))
                hashes = words.hashes()
                counts = [word_counts(hashes[i:j]) for i, j in zip(words.first, words.first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("text_key"), pa.array(counts, pa.binary())], ["text_key", "counts"])

    def pairs(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        kind = table.column("class").combine_chunks().dictionary_encode().indices.to_numpy()
        sizes, block = table.column("size").to_numpy(), table.column("block").to_numpy()
        bits = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint8).reshape(len(table), -1)
        left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        one = table.column("low")[0].as_py() == table.column("high")[0].as_py()
        a, b = [], []
        if one or block.min() < block.max():
            y = np.unpackbits(bits[right], axis=1).astype(np.float32)
            for i in range(0, len(left), 500):
                some = left[i:i + 500]
                x = np.unpackbits(bits[some], axis=1).astype(np.float32)
                near = may_be_similar([x, y], [sizes[some], sizes[right]], least) & (kind[some][:, None] != kind[right])
                if one:
                    near &= some[:, None] < right
                p, q = np.nonzero(near)
                a.append(some[p])
                b.append(right[q])
        keys = table.column("text_key")
        a, b = (pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (a, b))
        return pa.table({"a": keys.take(a), "b": keys.take(b)})

    groups = (members.groupBy("value").agg(F.min("class").alias("first"), F.max("class").alias("last"), F.count("*").alias("n"))
              .where(F.col("first") != F.col("last")).select("value", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    texts = stage(members.join(groups, "value").select("value", "text_key", "size", "class", "blocks"), "near-apart")
    counts = compared.join(texts.select("text_key").distinct(), "text_key").select("text_key", "text").mapInArrow(counted, "text_key binary, counts binary")
    block = F.pmod(F.xxhash64("text_key"), "blocks").cast("int")
    dealt = (texts.join(counts, "text_key").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("value", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "text_key", "size", "class", "counts"))
    return (dealt.groupBy("value", "low", "high").applyInArrow(pairs, "a binary, b binary")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _sharing(texts: DataFrame, sketches: int, minima: int) -> DataFrame:
    """Each ``value`` of a sketch that several texts have, with each of those texts: its
    ``text_key``, ``size`` in words, and ``weight``, how often others share its sketches."""

    def sketched(batches):
        for whole in batches:
            for batch in slices(whole):
                words = words_of(batch.column("text"))
                hashes, sizes = words.hashes(), np.diff(words.first)
                full = np.flatnonzero(sizes)
                values = [sketch(hashes[words.first[i]:words.first[i + 1]], sketches, minima) for i in full]
                if values:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("text_key").take(pa.array(full)), pa.array(sizes[full], pa.int64()),
                         pa.array([v.view(np.int64) for v in values], pa.list_(pa.int64()))], ["text_key", "size", "values"])

    one_each = stage(texts.select("text_key", "text").mapInArrow(sketched, "text_key binary, size long, values array<long>")
                     .groupBy("text_key").agg(F.first("size").alias("size"), F.first("values").alias("values")), "sketches")
    every = one_each.select("text_key", "size", F.explode("values").alias("value"))
    shared = stage(every.groupBy("value").agg(F.count("*").alias("n")).where("n > 1"), "shared-sketches")
    groups = stage(every.join(shared, "value"), "sketch-groups")
    discard(one_each, shared)
    weights = groups.groupBy("text_key").agg(F.sum("n").alias("weight"))
    members = stage(groups.drop("n").join(weights, "text_key"), "sketch-members")
    discard(groups)
    return members


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (``text_key``, ``class``) after new links joined some of them.

    Each class points to the least one among itself and those it has links to, and is
    replaced by it. Links inside a class go, so few are left after each round."""
    def ends(of: DataFrame, to: DataFrame) -> DataFrame:
        a, b = (to.select(F.col("class").alias(end), F.col("least").alias(f"{end}_to")) for end in "ab")
        return (of.join(a, "a", "left").join(b, "b", "left")
                .select(F.coalesce("a_to", "a").alias("a"), F.coalesce("b_to", "b").alias("b")).where("a != b")
                .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    edges = stage(ends(links, classes.select(F.col("text_key").alias("class"), F.col("class").alias("least"))), "near-edges")
    while edges.limit(1).count():
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
        to = stage(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")).withColumnRenamed("a", "class"), "near-labels")
        classes = stage(classes.join(to, "class", "left").select("text_key", F.coalesce("least", "class").alias("class")), "near-labels")
        after = stage(ends(edges, to), "near-edges")
        discard(edges, to)
        edges = after
    discard(edges)
    return classes
