"""Build a Merkle manifest of a corpus: one root hash and an inclusion proof for each row.

Each tree is partitioned into aligned blocks of a few hundred nodes. A block stores each level as
one string of hex digests, so a parent is the hash of a fixed-width substring, and a node's siblings
are the substrings on either side of it. Block roots become the nodes of the next tier, recursively.
Proofs are built top-down by joining each block to the proof of its root, so no task needs more
than one block of a tree at a time, regardless of group size. Text is hashed before any shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from carrel.functions.arithmetic import integer_divide
from carrel.functions.columns import as_column
from carrel.operators.joins import lookup
from carrel.operators.ordering import build_ranked_lists
from carrel.storage.scratch import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Length of a hex-encoded SHA-256 digest.
_WIDTH = 64
_NO_SIBLINGS = "CAST(array() AS array<struct<before: string, after: string>>)"


def leaf_hash(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, encoded as ``<bytes>:<value>``, or ``-`` if null."""
    values = [as_column(field).cast("string") for field in fields]
    length_prefixed = [concat(octet_length(value), lit(":"), value) for value in values]
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Compute the Merkle root from a leaf and its inclusion proof; null if the leaf is null."""

    def hash_parent(node: Column, siblings: Column) -> Column:
        return sha2(concat(siblings["before"], node, siblings["after"]), 256)

    return aggregate(proof, leaf, hash_parent)


def proof_hash(proof: Column | str = "proof") -> Column:
    """Return the SHA-256 of a proof's sibling digests, ordered leaf to root and left to right."""
    levels = transform(
        proof, lambda siblings: concat(siblings["before"], siblings["after"])
    )
    return sha2(array_join(levels, ""), 256)


def build_manifest(
    documents: DataFrame,
    *,
    fields: Sequence[Column | str] = FIELDS,
    group: Column | str = "lang",
    fanout: int = 2,
    block_levels: int = 8,
) -> DataFrame:
    """Build a Merkle manifest with ``(doc_id, leaf, subroot, root, proof)`` for each row.

    Leaves are sorted by ``doc_id`` within each ``group``. At each level, the hex digests of every
    ``fanout`` consecutive nodes are hashed into a parent. A shorter final chunk is hashed too, even
    if it has one node. The last remaining node is the group's ``subroot``. Subroots are combined
    into the ``root`` the same way, in byte order of their groups. For each level from leaf to root,
    ``proof`` holds the sibling digests ``before`` and ``after`` the node on the row's path.
    ``block_levels`` sets the number of levels per block and does not affect the result.

    Null forms its own group and sorts first, as does a null id within a group. Null and empty
    fields hash differently. Ties on id are broken by leaf hash, and each duplicate row gets its own
    leaf. Text is never truncated. Empty input returns no rows and therefore has no root.
    """
    if fanout < 2 or block_levels < 1:
        raise ValueError(
            "A tree needs a fanout of 2 or more, and a block at least one level"
        )
    forest = _MerkleForest(fanout, block_levels)
    # Null maps to an empty key, which sorts before every prefixed value.
    tree_key = coalesce(concat(lit("="), as_column(group).cast("string")), lit(""))
    leaves = documents.select(tree_key, "doc_id", leaf_hash(fields)).toDF(
        "tree", "name", "node"
    )

    def prove_root(roots: DataFrame) -> DataFrame:
        tops = struct(col("node").alias("root"))
        return roots.select(
            "tree", "name", tops.alias("tops"), expr(_NO_SIBLINGS).alias("proof")
        )

    def prove_subroots(subroots: DataFrame) -> DataFrame:
        nodes = subroots.select(lit(""), "tree", "node").toDF("tree", "name", "node")
        return forest.prove(nodes, prove_root).select(
            col("name").alias("tree"),
            lit(0).alias("name"),
            struct(col("node").alias("subroot"), "tops.root").alias("tops"),
            "proof",
        )

    return forest.prove(leaves, prove_subroots).select(
        col("name").alias("doc_id"), col("node").alias("leaf"), "tops.*", "proof"
    )


def verify_documents(
    documents: DataFrame,
    manifest: DataFrame,
    *,
    fields: Sequence[Column | str] = FIELDS,
    trusted_root: str | None = None,
) -> DataFrame:
    """Verify documents against a manifest, adding ``folded_root`` and ``verified`` to its rows.

    ``folded_root`` is recomputed from the unchanged document if it exists, or otherwise from the
    modified row with the same ``doc_id`` (the lowest leaf hash if there are several). If the
    document was deleted, or was modified and has a null id, ``folded_root`` is null and
    ``verified`` is false. Documents missing from the manifest are ignored; use
    :func:`compare_manifests` to find them.

    Anyone who can tamper with the documents may also rebuild the manifest. Pass a separately stored
    ``trusted_root`` to verify proofs against it instead of the manifest's own root.
    """
    expected_root = col("root") if trusted_root is None else lit(trusted_root)
    manifest = manifest.select("doc_id", "leaf", "subroot", "root", "proof")
    manifest_leaves = manifest.select("doc_id", "leaf", lit(True).alias("listed"))
    current_leaves = documents.select("doc_id", leaf_hash(fields), lit(False))
    all_leaves = materialize(manifest_leaves.union(current_leaves))
    unmatched = materialize(
        all_leaves.groupBy("doc_id", "leaf")
        .agg(bool_and("listed").alias("gone"), bool_or("listed").alias("listed"))
        .filter("gone OR NOT listed")
    )
    new_leaves = (
        unmatched.filter("NOT listed").groupBy("doc_id").agg(F.min("leaf").alias("now"))
    )
    changes = materialize(
        lookup(unmatched.filter("gone"), new_leaves, "doc_id").select(
            "leaf", "gone", "now"
        )
    )
    current_leaf = when(col("gone"), col("now")).otherwise(col("leaf"))
    return (
        lookup(manifest, changes, "leaf", skewed_like=all_leaves)
        .select(
            *manifest.columns,
            compute_root_from_proof(current_leaf).alias("folded_root"),
        )
        .withColumn("verified", col("folded_root").eqNullSafe(expected_root))
    )


def compare_manifests(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``(doc_id, change, removed, added)`` for each id that differs between two manifests.

    ``change`` is ``added``, ``removed`` or ``changed``, and the last two columns count the id's
    removed and added leaves. No text is read, and leaves under a subroot shared by both manifests
    are filtered out before the per-document aggregation. Null ids are treated as one id, and
    duplicate rows are counted individually. Identical or empty manifests return no rows.
    """
    old_leaves, new_leaves = (
        manifest.select("subroot", "doc_id", "leaf", lit(sign).alias("gain"))
        for manifest, sign in ((before, -1), (after, 1))
    )
    leaves = materialize(old_leaves.union(new_leaves))
    delta = col("gain")

    def find_net_changes(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum(delta).alias("gain")).filter(delta != 0)

    changed_subroots = materialize(
        find_net_changes(leaves, "subroot").select("subroot")
    )
    change_type = when(col("removed") == 0, "added").when(col("added") == 0, "removed")
    return (
        find_net_changes(
            lookup(leaves, changed_subroots, "subroot", "left_semi"), "doc_id", "leaf"
        )
        .groupBy("doc_id")
        .agg(
            F.sum(greatest(-delta, lit(0))).alias("removed"),
            F.sum(greatest(delta, lit(0))).alias("added"),
        )
        .select(
            "doc_id",
            change_type.otherwise("changed").alias("change"),
            "removed",
            "added",
        )
    )


# Callback that takes tree roots (tree, name, node) and returns the remaining proof above each one,
# as (tree, name, tops, proof). ``tops`` is propagated to every node of the tree.
_Above = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _MerkleForest:
    """A set of Merkle trees with the same fanout and block size, built in parallel."""

    fanout: int
    block_levels: int

    @property
    def block_nodes(self) -> int:
        return self.fanout**self.block_levels

    def prove(self, leaves: DataFrame, prove_roots: _Above) -> DataFrame:
        """Return ``(tree, name, node, tops, proof)`` for each leaf ``(tree, name, node)``."""
        lists = build_ranked_lists(materialize(leaves), "tree", ["name", "node"])
        nodes = lookup(lists.ranked, lists.spans, "tree", "inner").select(
            "tree",
            "name",
            "node",
            "length",
            (col("rank") - col("before") - 1).alias("place"),
        )
        return self._prove_tier(
            nodes, lists.spans.agg(F.max("length")).first()[0] or 0, prove_roots
        )

    def _prove_tier(
        self, nodes: DataFrame, max_length: int, prove_roots: _Above
    ) -> DataFrame:
        """Build proofs for a tier, given each node's index (``place``) and its tier ``length``."""
        blocks = materialize(self._blocks(nodes))
        roots = blocks.select(
            "tree",
            col("block").alias("name"),
            col("top").alias("node"),
            (integer_divide(col("length") - 1, self.block_nodes) + 1).alias("length"),
            col("block").alias("place"),
        )
        if max_length <= self.block_nodes:
            root_proofs = prove_roots(roots)
        else:
            root_proofs = self._prove_tier(
                roots, -(-max_length // self.block_nodes), prove_roots
            )
        block_proofs = root_proofs.select(
            "tree", col("name").alias("block"), "tops", "proof"
        )
        return (
            blocks.join(block_proofs, ["tree", "block"])
            .select("tree", "tops", "proof", inline(transform("names", self._member)))
            .select(
                "tree",
                "name",
                "node",
                "tops",
                concat("siblings", "proof").alias("proof"),
            )
        )

    def _blocks(self, nodes: DataFrame) -> DataFrame:
        """Group nodes into blocks with their ``names``, root (``top``) and lower ``levels``.

        Levels are stored as ASCII bytes because indexing into a string takes a linear scan in Spark.
        """
        members = sort_array(collect_list(struct("place", "name", "node")))
        blocks = (
            nodes.groupBy(
                "tree", integer_divide("place", self.block_nodes).alias("block")
            )
            .agg(members.alias("members"), F.max("length").alias("length"))
            .withColumn("level0", array_join("members.node", "").cast("binary"))
        )
        level_cols = [f"level{height}" for height in range(self.block_levels + 1)]
        for child_col, parent_col in zip(level_cols, level_cols[1:]):
            blocks = blocks.withColumn(parent_col, self._parents(col(child_col)))
        # A partial last block has the same height as the others. Hashing only stops early when the
        # entire tree is reduced to a single node.
        height = sum(
            (col("length") > self.fanout**level).cast("int")
            for level in range(self.block_levels)
        )
        return blocks.select(
            "tree",
            "block",
            "length",
            col("members.name").alias("names"),
            F.slice(array(*level_cols), 1, height).alias("levels"),
            get(array(*level_cols), height).cast("string").alias("top"),
        )

    def _parents(self, level: Column) -> Column:
        stride = self.fanout * _WIDTH
        starts = sequence(lit(1), F.length(level), lit(stride))
        parents = transform(
            starts, lambda start: sha2(substring(level, start, stride), 256)
        )
        return array_join(parents, "").cast("binary")

    def _member(self, name: Column, index: Column) -> Column:
        """Return the node at ``index`` in its block, with its siblings at each block level."""
        subtree_sizes = lit(
            [self.fanout**height for height in range(self.block_levels)]
        )

        def get_siblings(level: Column, height: Column) -> Column:
            ancestor_index = integer_divide(index, subtree_sizes[height])
            first_index = ancestor_index - ancestor_index % self.fanout
            return struct(
                _slice_digests(level, first_index, ancestor_index).alias("before"),
                _slice_digests(
                    level, ancestor_index + 1, first_index + self.fanout
                ).alias("after"),
            )

        node = coalesce(_slice_digests(get("levels", 0), index, index + 1), "top")
        siblings = transform("levels", get_siblings)
        return struct(
            name.alias("name"), node.alias("node"), siblings.alias("siblings")
        )


def _slice_digests(level: Column, start: Column, stop: Column) -> Column:
    offset = (start * _WIDTH + 1).cast("int")
    length = ((stop - start) * _WIDTH).cast("int")
    return substring(level, offset, length).cast("string")
