"""A Merkle manifest: a root hash for a dataset, and an inclusion proof for each row.

Each row is a leaf. The rows of each group (e.g. a language) form a tree ordered by id, and the
group subroots form a top-level tree, so a group can be shared and verified independently.
Rows are hashed map-side. Only digests are shuffled, in blocks of bounded size.
Appending hashes only the new rows, and consistency proofs show that existing rows are unchanged.
The stored log is append-only, so every previous release can still be loaded from it.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.sql import quote
from shelfcast.llm.hot_groups import (
    COPIES_COL,
    NODE_COL,
    group_duplicates,
    join_duplicate_groups,
)
from shelfcast.llm.postorder_log import (
    DIGEST,
    PREVIOUS_LEAVES_COL,
    INDEX,
    LEAVES,
    PATH,
    TREE,
    append_to_logs,
    build_logs,
    compute_root_from_path,
    is_root,
    add_proof_paths,
)
from shelfcast.llm.texts import DOC_ID_COL, TEXT_COL
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.ranking import with_position
from shelfcast.session import map_concurrently
from shelfcast.sources.location import Location
from shelfcast.sources.workspace import materialize, scratch_scope

DOCUMENT_FIELDS = (DOC_ID_COL, "source", "lang", "n_chars", TEXT_COL)
LEAF, ROW_DIGEST = "leaf", "row_digest"

# Id of the top-level tree built over the subroots; group trees are numbered from 0.
TOP_TREE_ID = -1

_SUMMARY_FILE = "manifest.json"


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of the fields, each as ``<UTF-8 byte length>:<text>`` or ``-`` if null."""
    string_cols = [F.col(quote(name)).cast("string") for name in fields]
    encoded_cols = [
        F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-"))
        for c in string_cols
    ]
    return F.sha2(F.concat(*encoded_cols), 256)


def proof_digest(path: Column) -> Column:
    """Return the SHA-256 of the sibling digests in a proof path, concatenated from leaf to root."""
    return F.sha2(
        F.array_join(F.transform(path, lambda s: F.concat(s.before, s.after)), ""), 256
    )


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a table.

    Attributes:
        entries: The ``doc_id``, ``leaf`` digest, ``tree`` and leaf ``index`` of each row.
        groups: The ``group``, number of ``leaves`` and ``subroot`` of each ``tree``.
        log: The nodes of all trees, with their postorder positions.
        fields: The columns hashed into each leaf.
        by: The grouping column.
        root: The root hash over all subroots, or None for an empty table.
    """

    entries: DataFrame
    groups: DataFrame
    log: DataFrame
    fields: Sequence[str]
    by: str
    root: str | None

    @classmethod
    def of(
        cls, docs: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS, by: str = "lang"
    ) -> Manifest:
        """Build a manifest with one subtree for each value of the column ``by``.

        Groups are sorted bytewise as strings, and rows by ``doc_id`` then leaf digest, nulls first.
        Duplicate rows each get their own leaf. Null and empty fields hash differently, and text is
        never truncated before hashing. Columns not listed in ``fields`` are ignored.
        """
        if DOC_ID_COL not in fields or by not in fields:
            raise ValueError(f"the fields must include {DOC_ID_COL} and {by}")
        entries, groups = _index_leaves(docs, fields, by)
        trees = build_logs(entries.withColumnRenamed(LEAF, DIGEST))
        groups, log, root = _build_top_tree(groups, trees)
        return cls(entries.drop(LEAVES), groups, log, fields, by, root)

    def appended(self, docs: DataFrame) -> Manifest:
        """Return a new manifest with ``docs`` appended, without rereading the existing rows.

        Equivalent to calling ``of`` on all rows. ``docs`` may be empty or introduce new groups.
        Raises ValueError if a new row sorts before an existing row of its group.
        """
        added_entries, added_groups = _index_leaves(docs, self.fields, self.by)
        groups = materialize(_merge_groups(self.groups, added_groups))

        def remap_tree_ids(df: DataFrame, source_tree_col: str) -> DataFrame:
            tree_mapping = groups.select(
                source_tree_col, TREE, PREVIOUS_LEAVES_COL, LEAVES
            ).dropna()
            renamed = df.drop(LEAVES).withColumnRenamed(TREE, source_tree_col)
            return join_lookup(renamed, tree_mapping, [source_tree_col]).drop(
                source_tree_col
            )

        old_entries = remap_tree_ids(self.entries, "earlier_tree")
        new_entries = remap_tree_ids(added_entries, "added_tree").withColumn(
            INDEX, F.col(INDEX) + F.col(PREVIOUS_LEAVES_COL)
        )
        entries = old_entries.unionByName(new_entries)
        _validate_append_order(entries)
        nodes = remap_tree_ids(
            self.log.filter(F.col(TREE) > TOP_TREE_ID), "earlier_tree"
        )
        trees = append_to_logs(nodes, new_entries.withColumnRenamed(LEAF, DIGEST))
        groups_with_subroots, log, root = _build_top_tree(
            groups.select(TREE, "group", LEAVES), trees
        )
        return Manifest(
            entries[self.entries.columns],
            groups_with_subroots,
            log,
            self.fields,
            self.by,
            root,
        )

    def consistency_with(self, previous_groups: DataFrame) -> DataFrame:
        """Flag each ``group`` of a previous manifest as ``consistent`` if unchanged or appended to.

        The consistency proof is the path of the group's previous last leaf. Its left siblings cover
        all preceding rows, so they alone must reproduce the previous subroot, and the full path
        must reproduce the current root. A group that shrank or was removed is inconsistent.
        """
        # Wrap the group in a struct to make the join key null-safe.
        join_key = F.struct("group").alias("key")
        last_index = (F.col(LEAVES) - 1).alias(INDEX)
        expected = previous_groups.select(
            join_key, last_index, F.col("subroot").alias("claimed")
        )
        last_entries = expected.join(self.groups.select(join_key, TREE), "key").join(
            self.entries, [TREE, INDEX]
        )
        height = F.when(F.col(INDEX) > 0, F.length(F.bin(INDEX))).otherwise(0)
        left_path = F.transform(
            F.slice(PATH, 1, height), lambda s: s.withField("after", F.lit(""))
        )
        previous_subroot, current_root = (
            compute_root_from_path(F.col(LEAF), path)
            for path in (left_path, F.col(PATH))
        )
        is_consistent = (previous_subroot == F.col("claimed")) & (
            current_root == F.lit(self.root)
        )
        results = self.proofs(materialize(last_entries)).select(
            "key", is_consistent.alias("consistent")
        )
        return (
            expected.join(results, "key", "left")
            .select("key.group", "consistent")
            .fillna(False)
        )

    def proofs(self, entries: DataFrame | None = None) -> DataFrame:
        """Add ``subroot``, ``root`` and the proof ``path`` to the given entries (default: all)."""
        return self._proofs(self.entries if entries is None else entries, F.lit(0))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify rows against the manifest; return one result per distinct row, with ``copies``.

        Each row is matched to the entry with the same digest, falling back to the first with the
        same id. Hashing ``row_digest`` along that entry's proof path gives ``folded_root``, and the
        row is ``verified`` if it equals ``root``. Rows with unknown ids have no entry and fail.
        """
        grouped_docs = docs.groupBy(
            DOC_ID_COL, leaf_digest(self.fields).alias(ROW_DIGEST)
        )
        first_entry = F.min(F.struct(TREE, INDEX, LEAF)).alias("entry")
        entries_by_digest = self.entries.groupBy(F.col(LEAF).alias(ROW_DIGEST)).agg(
            first_entry
        )
        digest_counts = grouped_docs.agg(F.count("*").alias("rows"))
        digest_matches = materialize(
            digest_counts.join(entries_by_digest.hint("merge"), ROW_DIGEST, "left")
        )

        # Wrap the id in a struct to make the join key null-safe.
        id_key = F.struct(DOC_ID_COL).alias("id")
        unmatched = digest_matches.filter(F.isnull("entry")).select(
            DOC_ID_COL, ROW_DIGEST, "rows", id_key
        )
        entries_by_id = self.entries.groupBy(id_key).agg(first_entry).hint("merge")
        duplicate_groups = (
            group_duplicates(unmatched, ROW_DIGEST, "id")
            .drop(NODE_COL)
            .join(entries_by_id, "id")
        )
        salt = F.when(F.col(COPIES_COL) > 1, F.col("salt")).alias("part")
        id_matches = join_duplicate_groups(
            unmatched, duplicate_groups.hint("merge"), ROW_DIGEST, "id"
        )
        id_matches = materialize(id_matches.select(*digest_matches.columns, salt))

        matched = digest_matches.unionByName(
            id_matches, allowMissingColumns=True
        ).filter(F.isnotnull("entry"))
        with_proofs = self._proofs(
            matched.select("*", "entry.*").drop("entry"), F.col("part")
        )
        unknown_docs = id_matches.filter(F.isnull("entry")).drop("entry")
        return (
            with_proofs.unionByName(unknown_docs, allowMissingColumns=True)
            .withColumn(
                "folded_root", compute_root_from_path(F.col(ROW_DIGEST), F.col(PATH))
            )
            .withColumn("verified", F.expr("coalesce(folded_root = root, false)"))
            .withColumnRenamed("rows", COPIES_COL)
            .drop("part")
        )

    def missing_from(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id``, ``leaf`` and count of rows missing or modified in ``docs``."""
        observed = docs.select(
            DOC_ID_COL,
            leaf_digest(self.fields).alias(LEAF),
            F.lit(-1).alias(COPIES_COL),
        )
        deltas = observed.union(self.entries.select(DOC_ID_COL, LEAF, F.lit(1)))
        return (
            deltas.groupBy(DOC_ID_COL, LEAF)
            .agg(F.sum(COPIES_COL).alias(COPIES_COL))
            .filter(f"{COPIES_COL} > 0")
        )

    def save(self, location: Location) -> int:
        """Save the manifest as the next release in ``location`` and return its zero-based number.

        Releases are atomic and incremental: each stores only new entries, new perfect subtrees and
        the few frontier nodes that later appends will change. Saving the latest release again is a
        no-op. Raises ValueError if the manifest does not extend the latest release.
        """
        releases = _list_releases(location)
        summary = {"fields": list(self.fields), "by": self.by, "root": self.root}
        previous_groups = self.groups.limit(0)
        if releases:
            latest_summary = _read_summary(releases[-1])
            if latest_summary == summary:
                return len(releases) - 1
            previous_groups = _read_release_table(releases[-1:], "groups")
            if latest_summary | {"root": self.root} != summary:
                raise ValueError(
                    f"the releases in {location.path} have other fields or groups"
                )
            if (
                inconsistent := self.consistency_with(previous_groups)
                .filter("NOT consistent")
                .first()
            ):
                raise ValueError(
                    f"stored rows of group {inconsistent.group!r} were changed or removed"
                )
        tables = self._release_tables(previous_groups)
        (location / f"{len(releases):09d}").publish(partial(_write, tables, summary))
        return len(releases)

    @classmethod
    def load(cls, location: Location, release: int | None = None) -> Manifest:
        """Load the manifest saved as the given release (default: the latest)."""
        releases = _list_releases(location)
        release = len(releases) - 1 if release is None else release
        if not 0 <= release < len(releases):
            raise FileNotFoundError(
                f"{location.path} holds only {len(releases)} releases"
            )
        history = releases[: release + 1]
        target = releases[release]
        groups, frontier = (
            _read_release_table([target], table) for table in ("groups", "frontier")
        )
        trees = groups.select(_group_join_key(F.col("group")), TREE, LEAVES)
        entries = join_lookup(_read_release_table(history, "entries"), trees, ["name"])
        nodes = join_lookup(_read_release_table(history, "nodes"), trees, ["name"])
        log = nodes.select(frontier.columns).union(frontier)
        return cls(
            entries.select(DOC_ID_COL, LEAF, TREE, INDEX),
            groups,
            log,
            **_read_summary(target),
        )

    def _release_tables(self, previous_groups: DataFrame) -> dict[str, DataFrame]:
        """Build the release tables, keying final rows by group since new groups shift tree ids."""
        group_key = _group_join_key(F.col("group"))
        previous_sizes = previous_groups.select(
            group_key, F.col(LEAVES).alias(PREVIOUS_LEAVES_COL)
        )
        trees = (
            self.groups.select(group_key, TREE)
            .join(previous_sizes, "name", "left")
            .fillna(0, [PREVIOUS_LEAVES_COL])
        )
        leaf_range_end = F.expr(f"shiftleft({INDEX} + 1, int(level))")
        is_final = (F.col(TREE) > TOP_TREE_ID) & (leaf_range_end <= F.col(LEAVES))
        entries = join_lookup(self.entries, trees, [TREE]).filter(
            F.col(INDEX) >= F.col(PREVIOUS_LEAVES_COL)
        )
        nodes = join_lookup(self.log.filter(is_final), trees, [TREE])
        return {
            "entries": entries.drop(TREE, PREVIOUS_LEAVES_COL),
            "nodes": nodes.filter(leaf_range_end > F.col(PREVIOUS_LEAVES_COL)).drop(
                TREE, PREVIOUS_LEAVES_COL, LEAVES
            ),
            "frontier": self.log.filter(~is_final),
            "groups": self.groups,
        }

    def _proofs(self, requests: DataFrame, salt: Column) -> DataFrame:
        top_tree = self.log.filter(F.col(TREE) <= TOP_TREE_ID)
        group_trees = self.log.filter(F.col(TREE) > TOP_TREE_ID)
        empty_path = F.array().cast("array<struct<before: string, after: string>>")
        root_node = top_tree.filter(is_root()).select(
            TREE, empty_path.alias(PATH), F.col(DIGEST).alias("root")
        )
        subroots = top_tree.filter("level = 0").select(
            TREE, INDEX, F.col(DIGEST).alias("subroot")
        )
        subroot_paths = add_proof_paths(top_tree, subroots, root_node, F.lit(0)).drop(
            TREE
        )
        return add_proof_paths(
            group_trees, requests, subroot_paths.withColumnRenamed(INDEX, TREE), salt
        )


def _list_releases(location: Location) -> list[Location]:
    return [
        location / name
        for name in location.folders_holding(_SUMMARY_FILE)
        if name.isdigit()
    ]


def _read_summary(release: Location) -> dict:
    return json.loads((release / _SUMMARY_FILE).read_text())


def _read_release_table(releases: Sequence[Location], table: str) -> DataFrame:
    return releases[0].spark.read.parquet(
        *((release / table).path for release in releases)
    )


def _write(
    tables: Mapping[str, DataFrame], summary: Mapping, release: Location
) -> None:
    map_concurrently(
        release.spark, lambda t: tables[t].write.parquet((release / t).path), tables
    )
    (release / _SUMMARY_FILE).write_text(json.dumps(summary))


def _group_join_key(group: Column) -> Column:
    """Return a non-null join key that preserves the group's sort order, nulls first."""
    return F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("name")


def _index_leaves(
    docs: DataFrame, fields: Sequence[str], by: str
) -> tuple[DataFrame, ...]:
    """Build entries and groups. Ranking is range-partitioned, so no task needs a whole group."""
    group_key = _group_join_key(F.col(quote(by)).cast("string"))
    row_id = F.monotonically_increasing_id().alias("copy")
    with scratch_scope() as retain:
        leaves = materialize(
            docs.select(group_key, DOC_ID_COL, leaf_digest(fields).alias(LEAF), row_id)
        )
        ranked = with_position(leaves, leaves.columns, "rank")
        group_sizes = ranked.groupBy("name").agg(
            F.min("rank").alias("first"), F.count("*").alias(LEAVES)
        )
        groups = with_position(group_sizes, ["name"], TREE)
        leaf_index = (F.col("rank") - F.col("first")).alias(INDEX)
        entries = join_lookup(ranked, groups, ["name"]).select(
            DOC_ID_COL, LEAF, TREE, leaf_index, LEAVES
        )
        group_value = F.expr("if(name = '', null, substr(name, 2)) AS group")
        return retain(entries), retain(groups.select(TREE, group_value, LEAVES))


def _build_top_tree(
    groups: DataFrame, trees: DataFrame
) -> tuple[DataFrame, DataFrame, str | None]:
    """Build the top-level tree; return the groups with subroots, the full log and the root hash."""
    subroots = trees.filter(is_root()).select(TREE, F.col(DIGEST).alias("subroot"))
    top_tree_cols = {TREE: F.lit(TOP_TREE_ID), LEAVES: F.lit(groups.count())}
    top_tree = build_logs(subroots.toDF(INDEX, DIGEST).withColumns(top_tree_cols))
    root = top_tree.filter(is_root()).agg(F.max(DIGEST)).first()[0]
    return groups.join(subroots, TREE), trees.unionByName(top_tree), root


def _merge_groups(previous_groups: DataFrame, added_groups: DataFrame) -> DataFrame:
    """Merge groups and reassign tree ids, keeping their source ids and previous leaf counts."""
    existing = previous_groups.selectExpr(
        "`group`",
        LEAVES,
        f"{LEAVES} AS {PREVIOUS_LEAVES_COL}",
        f"{TREE} AS earlier_tree",
    )
    combined = existing.unionByName(
        added_groups.withColumnRenamed(TREE, "added_tree"), allowMissingColumns=True
    )
    leaf_counts = (
        F.zeroifnull(F.sum(name)).alias(name) for name in (LEAVES, PREVIOUS_LEAVES_COL)
    )
    tree_ids = (F.max(name).alias(name) for name in ("earlier_tree", "added_tree"))
    return with_position(
        combined.groupBy("group").agg(*leaf_counts, *tree_ids), ["group"], TREE
    )


def _validate_append_order(entries: DataFrame) -> None:
    """Raise ValueError if a group's first new entry sorts before its last existing entry."""
    boundary_entries = entries.filter(
        F.col(INDEX).between(F.col(PREVIOUS_LEAVES_COL) - 1, F.col(PREVIOUS_LEAVES_COL))
    )
    sort_key = F.struct(DOC_ID_COL, LEAF)
    first_keys = boundary_entries.groupBy(TREE).agg(
        F.min(sort_key).alias("due"), F.min_by(sort_key, INDEX).alias("found")
    )
    if violation := first_keys.filter("due != found").first():
        raise ValueError(
            f"{DOC_ID_COL} {violation.due[DOC_ID_COL]} belongs before an earlier row of its group"
        )
