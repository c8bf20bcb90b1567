"""Document fingerprints as Merkle trees over paragraphs and sections, using built-in Spark functions.

Each line is a paragraph. Sections use content-defined chunking: a section ends after a blank line or after a
paragraph whose hash is below a threshold (about one in eight), so an insertion only affects its own section. The root
is the SHA-256 of the section hashes, and a section hash is the SHA-256 of its paragraph hashes. Paragraphs are in
turn hashed from their sentences, so a long paragraph that is partly edited still counts as a partial match.

The tree schema is ``struct<root, sections: array<struct<hash, first, paragraphs: array<struct<hash, leaves>>>>>``.
``first`` is the zero-based index of the section's first paragraph. A leaf is a sentence's hash followed by its length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.llm.columns import let, null_to_empty

HASH_DIGITS = 64
# A paragraph whose hexadecimal hash sorts below this ends its section.
SECTION_BOUNDARY_THRESHOLD = "2"
SENTENCE_END = "[.!?] |[。！？]"


def merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text. Roots match if and only if the texts match; null is treated as empty."""
    paragraphs = F.transform(F.split(null_to_empty(text), "\n"), _paragraph)
    return let(let(paragraphs, _split_sections), _with_root)


def tree_similarity(left_tree: Column, right_tree: Column) -> Column:
    """Return the similarity of two trees, from 0 to 1. Only identical texts score 1.

    This is the weighted Dice coefficient of their distinct nodes. Sentences are weighted by length, and all other
    nodes have weight 1.
    """

    def dice_coefficient(left: Column, right: Column) -> Column:
        shared_weight = _total_weight(F.array_intersect(left, right))
        return 2 * shared_weight / (_total_weight(left) + _total_weight(right))

    similarity = let(
        _nodes(left_tree),
        lambda left: let(
            _nodes(right_tree), lambda right: dice_coefficient(left, right)
        ),
    )
    return F.when(left_tree["root"] == right_tree["root"], 1.0).otherwise(similarity)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add or replace the ``tree`` (Merkle tree of ``text``) and ``fingerprint`` (root hash) columns."""
    return docs.withColumn("tree", merkle_tree("text")).withColumn(
        "fingerprint", F.col("tree.root")
    )


def locate_edits(
    tree_pairs_df: DataFrame, key_col: str, before_col: str, after_col: str
) -> DataFrame:
    """Diff pairs of trees by paragraph, returning ``key_col``, ``change`` (removed or added) and ``paragraph``.

    ``tree_pairs_df`` has one row per key, with the trees in ``before_col`` and ``after_col``. Only differing subtrees
    are expanded: matching roots are skipped, then matching sections. Paragraphs that only moved are not reported.
    """
    changed_df = tree_pairs_df.filter(
        F.col(before_col)["root"] != F.col(after_col)["root"]
    )

    def explode_sections(tree_col: str) -> DataFrame:
        return changed_df.select(
            F.struct(key_col).alias("document"), F.inline(F.col(tree_col)["sections"])
        )

    def get_candidate_paragraphs(tree_col: str, other_col: str) -> DataFrame:
        unmatched_df = explode_sections(tree_col).join(
            explode_sections(other_col), ["document", "hash"], "left_anti"
        )
        return unmatched_df.select(
            "document", "first", F.posexplode("paragraphs.hash").alias("place", "node")
        )

    def diff_paragraphs(tree_col: str, other_col: str, change_type: str) -> DataFrame:
        unmatched_df = get_candidate_paragraphs(tree_col, other_col).join(
            get_candidate_paragraphs(other_col, tree_col),
            ["document", "node"],
            "left_anti",
        )
        paragraph_index = (F.col("first") + F.col("place")).alias("paragraph")
        return unmatched_df.select(
            "document.*", F.lit(change_type).alias("change"), paragraph_index
        )

    return diff_paragraphs(before_col, after_col, "removed").union(
        diff_paragraphs(after_col, before_col, "added")
    )


def _paragraph(line: Column) -> Column:
    sentences = F.split(F.regexp_replace(line, SENTENCE_END, "$0\n"), "\n")
    leaves = F.transform(
        sentences, lambda sentence: F.concat(F.sha2(sentence, 256), F.length(sentence))
    )
    return let(
        leaves,
        lambda nodes: F.struct(
            _parent_hash("paragraph", nodes).alias("hash"), nodes.alias("leaves")
        ),
    )


def _split_sections(paragraphs: Column) -> Column:
    def is_boundary(position: Column) -> Column:
        paragraph = paragraphs[position - 1]
        return (
            (position == F.size(paragraphs))
            | (paragraph["hash"] < SECTION_BOUNDARY_THRESHOLD)
            | (_node_length(paragraph["leaves"][0]) == 0)
        )

    def build_section(start: Column, stop: Column) -> Column:
        children = F.slice(paragraphs, start + 1, stop - start)
        section_hash = _parent_hash("section", children["hash"])
        return F.struct(
            section_hash.alias("hash"),
            start.alias("first"),
            children.alias("paragraphs"),
        )

    def split_at(boundaries: Column) -> Column:
        return F.transform(
            boundaries,
            lambda stop, index: build_section(
                F.coalesce(F.get(boundaries, index - 1), F.lit(0)), stop
            ),
        )

    return let(
        F.filter(F.sequence(F.lit(1), F.size(paragraphs)), is_boundary), split_at
    )


def _with_root(sections: Column) -> Column:
    return F.struct(
        _parent_hash("root", sections["hash"]).alias("root"), sections.alias("sections")
    )


def _parent_hash(level: str, children: Column) -> Column:
    """Hash an internal node. Sentences never contain newlines, so the hash input cannot match that of a leaf."""
    return F.sha2(F.concat_ws("\n", F.lit(level), children), 256)


def _nodes(tree: Column) -> Column:
    paragraphs = F.flatten(tree["sections"]["paragraphs"])
    internal_nodes = F.concat(
        paragraphs["hash"], tree["sections"]["hash"], F.array(tree["root"])
    )
    return F.array_union(
        F.flatten(paragraphs["leaves"]),
        F.transform(internal_nodes, lambda node: F.concat(node, F.lit("1"))),
    )


def _node_length(node: Column) -> Column:
    return (
        F.substring(node.cast("binary"), HASH_DIGITS + 1, 10)
        .cast("string")
        .cast("long")
    )


def _total_weight(nodes: Column) -> Column:
    return F.aggregate(
        nodes, F.lit(0).cast("long"), lambda acc, node: acc + _node_length(node)
    )
