"""Near duplicates: an exact Jaccard join of word shingles over a token-group matrix.

A token is a hashed shingle.  The steps:

1. Documents with the same token set are one set from here on.
2. Tokens are exchanged once to find those that two or more sets share.  A set
   with too few shared tokens to reach the similarity with any other is done.
3. Similar sets are partitioned into groups: those linked with the same centre.
4. The matrix holds which tokens occur in which group.  The tokens that a set has
   in a group, looked up for its rarest tokens, bound its overlap with every
   member.  Only groups that reach the bound qualify.
5. A qualifying group is first tested by its most typical member.  Groups that
   this connects need no further look; the others are opened and compared member
   by member.

The shared tokens of a set are ordered from rare to frequent.  Where two linked sets
have their first common token, all that they have in common is still to come in
both.  So each token's place in a set bounds the size of the sets that can be linked
with it there, and only tokens whose bounds admit each other's sets are joined.  The
same holds for the first ``common`` tokens, with a bound that is as much wider; pairs
with fewer such tokens are not linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarmine.llm.components import connected_components
from polarmine.llm.stretches import spread
from polarmine.llm.tables import map_batches, written

SHINGLE = 5
SIMILAR = 75  # hundredths
BUCKET_TOKENS = 3_000_000
LEAST_BITS, MOST_BITS = 6, 20
# A token's code is its frequency class above CODE_BITS bits of its hash.
CODE_BITS = 60
CENTRE_TOKENS = 8
COMMON_PART = 60
HASH_MASK = (1 << CODE_BITS) - 1


def word_hashes(stretches: list[str]) -> list[bytes]:
    words = (stretch.encode().strip().lower() for stretch in stretches)
    return [xxhash.xxh3_64_intdigest(word).to_bytes(8, "little") if word else b"" for word in words]


def token_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of shingles; a text of fewer words is one shingle."""
    return map(token_set, spread(texts, word_hashes, np.uint64))


def token_set(hashes: np.ndarray) -> np.ndarray:
    if not len(hashes):
        return hashes
    width = min(SHINGLE, len(hashes))
    count = len(hashes) - width + 1
    mixed = np.full(count, width, np.uint64)
    for at in range(width):
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + hashes[at:at + count]
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed.sort()
    return mixed[np.r_[True, mixed[1:] != mixed[:-1]]]


def set_number(tokens: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) >> 1


def _sizes():
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = token_sets(batch.column("text"))
        rows = [(len(tokens), set_number(tokens) if len(tokens) else None) for tokens in sets]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*rows))],
                                          ["doc_id", "n_shingles", "set_id"])

    return convert


def _blocks(bits: int):
    """Cut a batch's tokens into one block for each bucket of the hash range."""
    kept = min(48, CODE_BITS - bits)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = {}
        for tokens in token_sets(batch.column("text")):
            if len(tokens):
                sets[set_number(tokens)] = tokens
        tokens = np.concatenate([*sets.values(), np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(sets), dtype=np.uint16), [len(s) for s in sets.values()])
        table = np.array([(number, len(s)) for number, s in sets.items()], np.int64).reshape(-1, 2)
        bucket = (tokens >> np.uint64(64 - bits)).astype(np.uint32)
        order = np.argsort(bucket, kind="stable")
        tokens, owner = tokens[order] & np.uint64((1 << kept) - 1), owner[order]
        used, begins = np.unique(bucket[order], return_index=True)
        rows = []
        for number, begin, end in zip(used.tolist(), begins, [*begins[1:], len(tokens)]):
            inside = np.zeros(len(sets), bool)
            inside[owner[begin:end]] = True
            place = np.cumsum(inside) - 1
            rows.append((number, table[inside].astype("<i8").tobytes(),
                         tokens[begin:end].view(np.uint8).reshape(-1, 8)[:, :6].tobytes(),
                         place[owner[begin:end]].astype("<u2").tobytes()))
        columns = zip(*rows) if rows else ((), (), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
            ["bucket", "sets", "tokens", "owners"])

    return convert


def _shared(bits: int):
    def collect(table: pa.Table) -> pa.Table:
        """The tokens of one bucket that two or more sets have, as codes, listed by set."""
        kept = min(48, CODE_BITS - bits)
        sets, tokens, owners, count = [], [], [], 0
        for own, packed, places in zip(*(table.column(name).to_pylist() for name in ("sets", "tokens", "owners"))):
            sets.append(np.frombuffer(own, "<i8").reshape(-1, 2))
            raw = np.zeros((len(packed) // 6, 8), np.uint8)
            raw[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
            tokens.append(raw.view(np.uint64).ravel())
            owners.append(np.frombuffer(places, "<u2").astype(np.int64) + count)
            count += len(sets[-1])
        numbers, same = np.unique(np.concatenate(sets), axis=0, return_inverse=True)  # batches may repeat a set
        token, owner = np.concatenate(tokens), same.ravel()[np.concatenate(owners)]
        order = np.lexsort((owner, token))
        token, owner = token[order], owner[order]
        fresh = np.ones(len(token), bool)
        fresh[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
        token, owner = token[fresh], owner[fresh]
        begins = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
        frequency = np.diff(np.r_[begins, len(token)])
        classes = np.minimum(np.log2(frequency) // 2, 7).astype(np.uint64)
        bucket = np.uint64(table.column("bucket")[0].as_py() << kept)
        codes = token | bucket | np.repeat(classes, frequency) << np.uint64(CODE_BITS)
        shared = np.repeat(frequency > 1, frequency)
        codes, owner = codes[shared].astype(np.int64), owner[shared]
        order = np.argsort(owner, kind="stable")
        present, begins = np.unique(owner[order], return_index=True)
        return pa.table({
            "set_id": pa.array(numbers[present, 0]), "n": pa.array(numbers[present, 1]),
            "codes": pa.ListArray.from_arrays(pa.array(np.r_[begins, len(codes)].astype(np.int32)), codes[order]),
        })

    return collect


def needed(n: Column) -> Column:
    """The smallest overlap of a set of ``n`` tokens with any set linked to it."""
    return F.ceil(n * SIMILAR / 100)


def similar(n: Column, codes: Column, m: Column, others: Column) -> Column:
    both = F.size(F.array_intersect(codes, others))
    return 100 * both >= SIMILAR * (n + m - both)


def common(n: Column) -> Column:
    """How many compared tokens two linked sets have in common at least, if the smaller one has ``n`` tokens."""
    return F.greatest(F.floor(n / COMMON_PART), F.lit(1))


def largest_partner(n: Column, rest: Column) -> Column:
    """The size of the largest set linked with a set of ``n`` tokens, if they have at most ``rest`` in common."""
    return F.floor(rest * (100 + SIMILAR) / SIMILAR) - n


def frequency() -> Column:
    """How frequent the tokens of a set are on average."""
    total = F.aggregate("codes", F.lit(0).cast("long"), lambda sum_, code: sum_ + F.shiftright(code, CODE_BITS))
    return total / F.col("n")


def candidate_sets(docs: DataFrame, total: int) -> DataFrame:
    """``set_id, n, codes`` of the sets whose shared tokens could reach the similarity; rare tokens come first."""
    bits = min(max(int(np.ceil(np.log2(max(total / BUCKET_TOKENS, 1)))), LEAST_BITS), MOST_BITS)
    blocks = map_batches(docs.select("text"), partial(_blocks, bits),
                         "bucket int, sets binary, tokens binary, owners binary")
    shared = blocks.groupBy("bucket").applyInArrow(_shared(bits), "set_id long, n long, codes array<long>")
    sets = shared.groupBy("set_id", "n").agg(F.sort_array(F.flatten(F.collect_list("codes"))).alias("codes"))
    return sets.where(F.size("codes") >= needed(F.col("n")))


def group_sets(sets: DataFrame) -> DataFrame:
    """``set_id, grp``: sets that are linked with the centre of their smallest token, directly or through it.

    The centre of a token is the set with the most frequent tokens of those that
    have it among their ``CENTRE_TOKENS`` smallest.  Copies that each differ from
    an original, and so more from one another, meet at the original.
    """
    hashes = F.sort_array(F.transform("codes", lambda code: code.bitwiseAND(F.lit(HASH_MASK))))
    keyed = written(sets.select("set_id", F.slice(hashes, 1, CENTRE_TOKENS).alias("keys"),
                                frequency().alias("frequency")), "smallest-tokens")
    centres = (keyed.select(F.explode("keys").alias("key"), F.struct("frequency", "set_id").alias("candidate"))
               .groupBy("key").agg(F.max("candidate")["set_id"].alias("y")))
    pairs = keyed.select(F.col("set_id").alias("x"), F.col("keys")[0].alias("key")).join(centres, "key")
    alone = sets.select("set_id", F.col("set_id").alias("grp"))
    return regroup(alone, links(pairs.where("x <> y"), sets))


def shared_tokens(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``code, set_id, n, most, grp, members`` of the compared tokens that occur in two or more groups."""
    n, shared = F.col("n"), F.size("codes")
    compared = F.slice("codes", F.lit(1), (shared - needed(n) + common(n)).cast("int"))
    listed = sets.select("set_id", "n", shared.alias("shared"), F.posexplode(compared).alias("at", "code"))
    most = largest_partner(n, F.col("shared") - F.col("at") + common(n) - 1)
    sized = groups.join(groups.groupBy("grp").agg(F.count(F.lit(1)).alias("members")), "grp")
    placed = written(listed.select("code", "set_id", "n", most.alias("most")).join(sized, "set_id"), "rare-tokens")
    crossing = placed.groupBy("code").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high")
    return written(placed.join(crossing.select("code"), "code"), "crossing-tokens")


def meetings(tokens: DataFrame) -> DataFrame:
    """``code, x, n_x, most_x, other``: the sets ``x`` and the larger groups that share a token which could link them.

    A group's row for a token has the smallest size of the members with that token
    and the largest size that their partners can have.  Only the smaller of two groups
    asks, so the members of a large group do not each ask for all small ones.
    """
    matrix = tokens.groupBy("code", F.col("grp").alias("other"), F.col("members").alias("members_other")).agg(
        F.min("n").alias("least_other"), F.max("most").alias("most_other"))
    return (tokens.join(matrix, "code")
            .where("(members < members_other OR members = members_other AND grp < other) "
                   "AND least_other <= most AND n <= most_other")
            .select("code", F.col("set_id").alias("x"), F.col("n").alias("n_x"), F.col("most").alias("most_x"), "other"))


def qualifying_groups(met: DataFrame) -> DataFrame:
    """``x, other``: the groups that share enough tokens with ``x`` to hold a set linked with it."""
    return (met.groupBy("x", "n_x", "other").agg(F.count(F.lit(1)).alias("hits"))
            .where(F.col("hits") >= common(needed(F.col("n_x")))).select("x", "other"))


def open_groups(met: DataFrame, tokens: DataFrame, opened: DataFrame) -> DataFrame:
    """Pairs ``x, y`` of a set and a member of a group opened for it that could be linked."""
    members = tokens.select("code", F.col("grp").alias("other"), F.col("set_id").alias("y"), F.col("n").alias("n_y"),
                            F.col("most").alias("most_y"))
    return (met.join(opened, ["x", "other"], "left_semi").join(members, ["code", "other"])
            .where("n_y <= most_x and n_x <= most_y")
            .groupBy("x", "y", "n_x", "n_y").agg(F.count(F.lit(1)).alias("hits"))
            .where(F.col("hits") >= common(F.least("n_x", "n_y"))))


def links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``x, y`` that reach the similarity, as edges ``a, b``."""
    left = sets.select(F.col("set_id").alias("x"), F.col("n").alias("n_x"), F.col("codes").alias("codes_x"))
    right = sets.select(F.col("set_id").alias("y"), F.col("n").alias("n_y"), F.col("codes").alias("codes_y"))
    return (pairs.select("x", "y").join(left, "x").join(right, "y")
            .where(similar(F.col("n_x"), F.col("codes_x"), F.col("n_y"), F.col("codes_y")))
            .select(F.col("x").alias("a"), F.col("y").alias("b")))


def regroup(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Groups joined by ``edges`` between their sets."""
    own = groups.select(F.col("set_id").alias("a"), F.col("grp").alias("b"))
    roots = connected_components(own.unionByName(edges))
    return written(groups.select("set_id").join(roots, F.col("set_id") == F.col("node"), "left")
                   .select("set_id", F.coalesce("root", "set_id").alias("grp")), "groups")


def link_sets(sets: DataFrame) -> DataFrame:
    """``set_id, grp`` with one ``grp`` for each connected component of the linked sets."""
    groups = group_sets(sets)
    tokens = shared_tokens(sets, groups)
    met = written(meetings(tokens), "meetings")
    qualifying = written(qualifying_groups(met), "qualifying-groups")
    typical = (sets.select("set_id", frequency().alias("frequency")).join(groups, "set_id").groupBy(F.col("grp").alias("other"))
               .agg(F.max_by("set_id", F.struct("frequency", "set_id")).alias("y")))
    groups = regroup(groups, links(qualifying.join(typical, "other"), sets))
    own = groups.select(F.col("set_id").alias("x"), F.col("grp").alias("own_grp"))
    others = groups.select(F.col("set_id").alias("other"), F.col("grp").alias("other_grp"))  # a group is named by a member
    apart = qualifying.join(own, "x").join(others, "other").where("own_grp <> other_grp").select("x", "other")
    return regroup(groups, links(open_groups(met, tokens, apart), sets))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Documents are
    linked if the Jaccard similarity of their sets of five-word shingles is at
    least 0.75; ``component_id`` is the smallest id that links lead to.  Texts of
    one to four words are one shingle.  Null texts and texts without words have no
    shingles and are linked with nothing.  Every row gives a row.  Shingles are
    compared by 54 to 60 bits of their hash, whole sets by 63.
    """
    sized = written(map_batches(docs.select("doc_id", "text"), _sizes, "doc_id long, n_shingles long, set_id long"),
                    "shingle-sets")
    total = sized.agg(F.sum("n_shingles")).first()[0] or 0
    groups = link_sets(written(candidate_sets(docs, total), "candidate-sets"))
    first = written(sized.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "first-ids")
    placed = first.join(groups, "set_id", "left").select("set_id", "first_id", F.coalesce("grp", "set_id").alias("grp"))
    least = placed.groupBy("grp").agg(F.min("first_id").alias("component_id"))
    components = written(placed.join(least, "grp").select("set_id", "component_id"), "components")
    return sized.join(components, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
