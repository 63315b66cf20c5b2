"""Find spelling variants at edit distance 1 by traversing tries stored as edge tables.

A search state holds a word, its position, its current node and its edit count. Each level joins the
states to their nodes' outgoing edges. A state that reaches another word with one edit has found a
neighbour. Three optimisations limit the frontier size and search depth:

- One edit leaves half of a word intact (Mihov and Schulz 2004). Forward and reverse tries are built
  for each word length, and traversal starts at the midpoint, skipping the high-fan-out levels.
- Insertion is the inverse of deletion, and substitution is symmetric, so only deletions and
  substitutions with a higher code point are tried.
- Edges are path-compressed up to the next branch, so word length alone adds no levels.
"""

from functools import reduce
from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    left,
    levenshtein,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_extract_all,
    reverse,
    split,
    struct,
    substring,
    translate,
    when,
    xxhash64,
    zip_with,
)

from holdfast.functions.numeric import flag, floor_div, or_zero
from holdfast.llm.columns import sanitize_text
from holdfast.operators.reshaping import explode_over_values, get_unused_column_name
from holdfast.operators.skew import find_hot_keys, spread_join
from holdfast.sources.folders import Folder
from holdfast.sources.scratch import resolve_output_folder

# Matches a sequence of Latin-1 letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"


def explode_words(
    docs: DataFrame, pattern: str = LETTERS, text_column: str = "text"
) -> DataFrame:
    """Replace each text with one `word` row per match of `pattern`, lowercasing only A-Z.

    Null and empty texts produce no rows, and duplicate rows are not deduplicated. Other columns are
    preserved, but an existing `word` is overwritten. A task holds one text's words in memory, which
    takes about ten times the size of the text.
    """
    token = col(token_column := get_unused_column_name(docs, "run"))
    tokens = explode(regexp_extract_all(sanitize_text(text_column), lit(pattern), 0))
    is_ascii = octet_length(token) == F.length(token)
    word = when(is_ascii, lower(token)).otherwise(
        translate(token, ascii_uppercase, ascii_lowercase)
    )
    return (
        docs.withColumn(token_column, tokens)
        .drop(text_column)
        .withColumn("word", word)
        .drop(token_column)
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    word_column: str = "word",
) -> DataFrame:
    """Group spelling variants under a canonical root word.

    Returns one row per `word` with at least `min_length` code points and `n` >= `min_count`
    occurrences. `n_near` counts its neighbours: words that differ by one inserted, deleted or
    substituted code point. `form` is the most frequent neighbour, provided its count `form_n` is at
    least `dominance` times `n`; otherwise both are null. Ties go to the first in code-point order.
    `root` is the end of the chain of forms and identifies the group.

    Null words and other columns are ignored, and empty input returns no rows. Word length is
    unlimited, but comparing two neighbours takes time quadratic in their length.
    """
    if dominance <= 1:
        raise ValueError(
            "the dominance must be above 1, or forms could lead in a circle"
        )
    work_dir = resolve_output_folder(occurrences.sparkSession, None)
    word = col("word")
    words = occurrences.select(col(word_column).alias("word")).where(
        F.length(word) >= min_length
    )
    word_counts = (
        words.groupBy(word).agg(F.count("*").alias("n")).where(col("n") >= min_count)
    )
    vocabulary = (work_dir / "vocabulary").write_table(word_counts)

    forward_pair = expr("struct(word, near, near_n)")
    reverse_pair = expr("struct(near AS word, word AS near, n AS near_n)")
    neighbours = (
        find_near_word_pairs(vocabulary, work_dir / "levels")
        .select(inline(array(forward_pair, reverse_pair)))
        .groupBy(word)
        .agg(
            F.count("*").alias("n_near"),
            min_by("near", struct(-col("near_n"), "near")).alias("form"),
            F.max("near_n").alias("form_n"),
        )
    )
    is_dominant = col("form_n") >= dominance * col("n")
    forms_df = vocabulary.join(neighbours, "word", "left").withColumns(
        {"n_near": or_zero("n_near")}
        | {name: when(is_dominant, col(name)) for name in ("form", "form_n")}
    )
    forms_df = (work_dir / "forms").write_table(forms_df)
    resolved_df = forms_df.join(
        _resolve_roots(forms_df, work_dir / "roots"), "word", "left"
    )
    root = coalesce("root", word).alias("root")
    return resolved_df.select(word, "form", root, "n", "n_near", "form_n")


def find_near_word_pairs(vocabulary: DataFrame, checkpoint_dir: Folder) -> DataFrame:
    """Return each word pair at edit distance 1 once, as `word`, `n`, `near` and `near_n`.

    `vocabulary` must hold distinct rows of `word` and `n`. Each level is written to
    `checkpoint_dir`, so losing an executor only requires recomputing part of one join.
    """
    frontier = _initial_states(vocabulary)
    terminal_states = []
    hot_keys = None
    for level in count():
        # A node never has more states than its parent, so only children of hot keys can be hot.
        hot_keys = find_hot_keys(frontier, ["node"]) if hot_keys or level == 0 else []
        transitions = spread_join(
            frontier, _next_trie_edges(frontier), ["node"], hot=hot_keys
        )
        next_states = (checkpoint_dir / str(level)).write_table(
            _advance_states(transitions)
        )
        terminal_states.append(next_states.where(isnotnull("end")))
        frontier = next_states.where(isnull("end")).drop("end", "end_n")
        if frontier.isEmpty():
            break

    word, neighbour = (_read(name) for name in ("letters", "end"))
    midpoint = floor_div(F.length("end"), 2).cast("int")
    is_duplicate = col("backward") & (left(word, midpoint) == left(neighbour, midpoint))
    pairs = reduce(DataFrame.union, terminal_states).where(~is_duplicate)
    return pairs.select(
        word.alias("word"), "n", neighbour.alias("near"), col("end_n").alias("near_n")
    )


def _read(column: str) -> Column:
    """Reverse the word in `column` for backward states. Applying this twice restores the word."""
    return when(col("backward"), reverse(column)).otherwise(col(column))


def _initial_states(vocabulary: DataFrame) -> DataFrame:
    """Start each word at the midpoint of four tries: both directions, its length and one less."""
    states = explode_over_values(
        explode_over_values(vocabulary, "backward", [False, True]), "surplus", [0, 1]
    )
    letters = _read("word")
    length = F.length("word") - col("surplus")
    position = floor_div(length + flag(col("backward")), 2).cast("int")
    return states.select(
        letters.alias("letters"),
        "n",
        "backward",
        "surplus",
        position.alias("position"),
        xxhash64("backward", length, left(letters, position)).alias("node"),
        lit(0).alias("edits"),
    )


def _lookahead(column: str, length: Column | int) -> Column:
    return substring(column, col("position") + 1, lit(length))


def _next_trie_edges(frontier: DataFrame) -> DataFrame:
    """Build the next level of trie edges from states with no edits and no length surplus.

    Each edge connects `node` to `child` via `label`. If only one word uses it, `end` is that word.
    """
    branches = (
        frontier.where("surplus = 0 AND edits = 0")
        .groupBy("node", "position", _lookahead("letters", 1))
        .agg(
            F.min("letters").alias("first"),
            F.max("letters").alias("last"),
            F.max("n").alias("n"),
        )
    )
    # A group's longest common prefix equals that of its lexicographic minimum and maximum.
    is_leaf = col("first") == col("last")
    char_matches = zip_with(split("first", ""), split("last", ""), lambda x, y: x == y)
    depth = when(is_leaf, F.length("first")).otherwise(
        array_position(char_matches, False) - 1
    )
    return branches.select(
        "node",
        _lookahead("first", depth.cast("int") - col("position")).alias("label"),
        xxhash64("node", _lookahead("first", 1)).alias("child"),
        when(is_leaf, col("first")).alias("end"),
        when(is_leaf, col("n")).alias("end_n"),
    )


def _advance_states(transitions: DataFrame) -> DataFrame:
    """Advance each state along edges that match exactly or with its one allowed edit.

    States that reach a leaf with no edits are dropped as self-matches, unless they have a trailing
    character to delete.
    """
    label, surplus = col("label"), col("surplus")
    segment, extended_segment = (
        _lookahead("letters", F.length(label) + extra) for extra in (0, surplus)
    )
    can_edit = (col("edits") == 0) & ((surplus == 1) | (label > segment))
    is_match = (label == segment) | (
        can_edit & (levenshtein(label, extended_segment, 1) == 1)
    )
    edit_cost = flag(label != segment)
    next_states = transitions.where(is_match).withColumns(
        {
            "position": col("position") + F.length(label) + edit_cost * surplus,
            "node": when(isnull("end"), col("child")),
            "edits": col("edits") + edit_cost,
        }
    )
    return next_states.where("end IS NULL OR edits + surplus > 0").drop(
        "label", "child"
    )


def _resolve_roots(forms_df: DataFrame, checkpoint_dir: Folder) -> DataFrame:
    """Resolve the `root` of each `word` that has a form, using pointer doubling."""
    pointers = forms_df.where(isnotnull("form")).select(
        "word", col("form").alias("root")
    )
    for iteration in count():
        joined_df = spread_join(
            pointers, pointers.toDF("root", "beyond"), ["root"], "left"
        )
        joined_df = (checkpoint_dir / str(iteration)).write_table(joined_df)
        pointers = joined_df.select("word", coalesce("beyond", "root").alias("root"))
        if joined_df.where(isnotnull("beyond")).isEmpty():
            return pointers
