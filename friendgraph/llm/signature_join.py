"""Near-duplicate documents: an exact Jaccard join of word n-gram sets.

Documents whose sets are equal form a class, and one of them stands for it.
Candidates come from a prefix filter: two sets that are similar enough share
one of their rarest n-grams, by the corpus's own document counts. Documents
that hang together by such n-grams form a group, and only these groups are
compared. A large group whose members mostly share nothing, such as a chain of
texts that quote each other, is compared n-gram by n-gram instead. Each
comparison walks two signature trees at once, whose nodes hold
the combined token bitmap and the size range of the sets below them, and
leaves out pairs of nodes whose greatest possible overlap is too small. Large
groups are cut into blocks, and every pair of blocks is a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.llm.common import components, map_arrow, ngram_hashes, saved, word_hashes
from friendgraph.llm.counts import with_corpus_counts

FAN = 8
BLOCK = 2_000
ROWS = 500
#: Text counted at a time; all n-grams of a block and their totals are in memory together.
SMALL_BLOCK_BYTES = 2_000_000


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run."""
    hashes = word_hashes.of((text or "").encode().lower().split())
    return np.unique(ngram_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


class SignatureTree:
    """Levels of nodes over sets, from the sets (level 0) up; a node covers FAN nodes below it."""

    def __init__(self, sets: list[np.ndarray], bits: int, depth: int):
        maps = np.zeros((len(sets), bits), bool)
        for row, s in zip(maps, sets):
            row[s & np.uint64(bits - 1)] = True
        sizes = np.array([len(s) for s in sets], np.int64)
        packed = np.packbits(maps, axis=1).view(np.uint64)
        # Tokens that fall on a taken bit: the overlap can exceed the common bits by so many.
        self.levels = [(packed, sizes, sizes, sizes - maps.sum(1))]
        for _ in range(depth):
            packed, low, high, spare = self.levels[-1]
            at = np.arange(0, len(low), FAN)
            self.levels.append((np.bitwise_or.reduceat(packed, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at)))

    def possible(self, other: SignatureTree, level: int, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Which node pairs may cover two sets that are similar enough."""
        (maps, low, high, spare), (maps2, low2, high2, spare2) = self.levels[level], other.levels[level]
        keep = (100 * high[i] >= percent * low2[j]) & (100 * high2[j] >= percent * low[i])
        for at in np.array_split(np.flatnonzero(keep), len(keep) * maps.shape[1] // 1_000_000 + 1):
            a, b = i[at], j[at]
            overlap = np.bitwise_count(maps[a] & maps2[b]).sum(1, np.int64) + np.minimum(spare[a], spare2[b])
            keep[at] = (100 + percent) * overlap >= percent * (low[a] + low2[b])
        return keep


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> np.ndarray:
    """Index pairs of sets with a Jaccard similarity of ``percent`` or more; without ``right``, within ``left``."""
    own = right is None
    orders = [np.array(sorted(range(len(x)), key=lambda i: (x[i][0], len(x[i]))), np.int64) for x in ([left] if own else [left, right])]
    sides = [[x[i] for i in o] for x, o in zip([left, right], orders)]
    bits = 1 << max(6, int(4 * np.mean([len(s) for x in sides for s in x])).bit_length())
    depth = max(0, int(np.ceil(np.log(max(map(len, sides))) / np.log(FAN))))
    trees = [SignatureTree(x, bits, depth) for x in sides]
    a, b = trees[0], trees[-1]
    i, j = (x.ravel() for x in np.meshgrid(np.arange(len(a.levels[-1][0])), np.arange(len(b.levels[-1][0])), indexing="ij"))
    for level in range(depth, -1, -1):
        if own:
            keep = i <= j if level else i < j
            i, j = i[keep], j[keep]
        keep = a.possible(b, level, i, j, percent)
        i, j = i[keep], j[keep]
        if level:
            steps = np.arange(FAN)
            i, j = (i[:, None, None] * FAN + steps[:, None] + 0 * steps).ravel(), (j[:, None, None] * FAN + 0 * steps[:, None] + steps).ravel()
            keep = (i < len(a.levels[level - 1][1])) & (j < len(b.levels[level - 1][1]))
            i, j = i[keep], j[keep]
    # The pairs left are counted exactly: mark one set's tokens, look up those of its partners.
    tokens, at = np.unique(np.concatenate([s for x in sides for s in x]), return_inverse=True)
    ends = np.cumsum([len(s) for x in sides for s in x])
    codes = np.split(at, ends[:-1])
    marked, found = np.zeros(len(tokens), bool), []
    shift = 0 if own else len(left)
    order = np.argsort(i, kind="stable")
    i, j = i[order], j[order]
    for part in np.split(np.arange(len(i)), np.flatnonzero(np.diff(i)) + 1) if len(i) else []:
        mine, theirs = codes[i[part[0]]], [codes[shift + k] for k in j[part]]
        marked[mine] = True
        sizes = np.array([len(x) for x in theirs])
        common = np.add.reduceat(marked[np.concatenate(theirs)].astype(np.int64), np.cumsum(sizes) - sizes)
        marked[mine] = False
        found.append(part[100 * common >= percent * (len(mine) + sizes - common)])
    hit = np.concatenate([np.empty(0, np.int64), *found])
    return np.stack([orders[0][i[hit]], orders[-1][j[hit]]], 1)


def _forest(pairs: np.ndarray, nodes: int) -> list[tuple[int, int]]:
    """As few of the pairs as connect the same nodes."""
    root = list(range(nodes))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    kept = []
    for x, y in pairs.tolist():
        a, b = top(x), top(y)
        if a != b:
            root[a] = b
            kept.append((x, y))
    return kept


def comparison_groups(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """``node, places``: the groups in which each node is compared, and into how many blocks each is cut.

    ``shared`` (``id, key``) lists the rare n-grams of the nodes, ``groups``
    (``node, component``) what hangs together by them. A component is one
    group, or each of its n-grams is; what copies fewer sets is taken. Either
    way two nodes that share an n-gram meet.
    """

    def copies(size):
        return F.col(size) * F.ceil(F.col(size) / BLOCK)

    sizes = saved(groups.groupBy("component").agg(F.count("*").alias("n")), "sizes")
    large = groups.join(sizes.where(F.col("n") > BLOCK), "component").withColumnRenamed("node", "id")
    runs = saved(shared.join(large, "id").groupBy("component", "n", "key").agg(F.count("*").alias("size")).where("size > 1"), "runs")
    loose = runs.groupBy("component", "n").agg(F.sum(copies("size")).alias("copies")).where(F.col("copies") < copies("n")).select("component")
    whole = groups.join(sizes, "component").join(loose, "component", "left_anti").select("node", "component", "n")
    apart = shared.join(runs.join(loose, "component", "left_semi").select("key", "size"), "key").select("id", "key", "size")
    place = F.struct(F.col("component").alias("group"), F.ceil(F.col("n") / BLOCK).alias("blocks"))
    # A node has no more places than n-grams, so the list is bounded by its text.
    return whole.union(apart).groupBy("node").agg(F.collect_list(place).alias("places"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate component of every document.

    A document's set holds its distinct runs of ``words`` words (ASCII letters
    in lower case, cut at ASCII white space); a shorter text is one run. Two
    documents link when their sets have a Jaccard similarity of ``percent``
    hundredths or more.

    Returns ``id_col, n_shingles, component_id`` for every row: the size of its
    set and the smallest id that links reach from it. Null texts and texts
    without words have an empty set and link with nothing; a null id gives a
    null component. Rows that share an id link with what any of them links with.
    ``id_col`` has to be of an integer type.
    """

    def finish(ids: list, hashes: list[np.ndarray], counts: list[np.ndarray]) -> dict:
        keys = []
        for s, c in zip(hashes, counts):
            rarest = np.lexsort((s, c))[: len(s) - -(-percent * len(s) // 100) + 1]
            keys.append(s[rarest][c[rarest] > 1].view(np.int64))
        return {"id": ids, "n_shingles": [len(s) for s in hashes], "class": [xxhash.xxh3_128_digest(s.tobytes()) for s in hashes], "keys": keys}

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_shingles long, class binary, keys array<long>"
    sets = saved(with_corpus_counts(rows, lambda text: shingles(text, words), finish, schema, key_bytes=4, block_bytes=SMALL_BLOCK_BYTES), "sets")
    known = sets.where("id is not null and n_shingles > 0")
    classes = saved(known.groupBy("class").agg(F.min("id").alias("first")), "classes")

    # Group documents that share a rare n-gram, by a link from each to the first of them.
    shared = known.join(classes.select(F.col("first").alias("id")).distinct(), "id", "left_semi").select("id", F.explode("keys").alias("key"))
    firsts = saved(shared.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last").select("key", "a"), "firsts")
    groups = saved(components(shared.join(firsts, "key").select("a", F.col("id").alias("b"))), "groups")

    # Block pairs of groups; small groups share a task.
    cells = groups.count() // BLOCK + 1
    member = comparison_groups(shared, groups)
    members = rows.join(member, rows["id"] == member["node"]).select("id", "text", "places")

    def to_sets(ids, texts, places):
        # A few texts at a time: their sets can take more memory than the texts.
        for part in (slice(i, i + ROWS) for i in range(0, len(ids), ROWS)):
            yield {"id": ids[part], "places": places[part], "tokens": [shingles(t.as_py(), words).tobytes() for t in texts[part]]}

    placed = map_arrow(members, to_sets, "id long, places array<struct<group: long, blocks: long>>, tokens binary")
    placed = placed.select("id", "tokens", F.inline("places")).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    cell = F.when(F.col("blocks") > 1, F.xxhash64("group", low, high)).otherwise(F.pmod(F.xxhash64("group"), F.lit(cells)))
    placed = placed.select(cell.alias("cell"), "group", low.alias("low"), high.alias("high"), "own", "id", "tokens")

    def compare(table: pa.Table) -> pa.Table:
        a, b = [], []
        table = table.sort_by([("group", "ascending"), ("low", "ascending"), ("high", "ascending"), ("own", "ascending"), ("id", "ascending")])
        ids, own = table["id"].to_numpy(), table["own"].to_numpy()
        keys = np.stack([table[c].to_numpy() for c in ("group", "low", "high")], 1)
        tokens = [np.frombuffer(x, np.uint64) for x in table["tokens"].to_pylist()]
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(ids)]
        for s, e in zip(edges, edges[1:]):
            cut = s + int(np.searchsorted(own[s:e], keys[s][2])) if keys[s][1] < keys[s][2] else e
            pairs = np.empty((0, 2), np.int64)
            if cut == e and e - s > 1 and keys[s][1] == keys[s][2]:
                pairs = similar_pairs(tokens[s:e], None, percent)
            elif s < cut < e:
                pairs = similar_pairs(tokens[s:cut], tokens[cut:e], percent) + [0, cut - s]
            for x, y in _forest(pairs, e - s):
                a.append(ids[s + x])
                b.append(ids[s + y])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    linked = components(placed.groupBy("cell").applyInArrow(compare, "a long, b long"))
    labels = classes.join(linked.withColumnRenamed("node", "first"), "first", "left")
    labels = saved(labels.select("class", F.coalesce("component", "first").alias("component_id")), "labels")
    found = sets.join(labels, "class", "left").select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
    return found.withColumnRenamed("id", id_col)
