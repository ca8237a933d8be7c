"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from tickfold.runtime import create_local_df

SYLLABLES = {
    "xa": "th er an ing ou st wh ea".split(),
    "xb": "sch ung ei tz ä ü keit pf".split(),
    "xc": "ción ñ ado ue ll os ez mi".split(),
    "xd": "ка ро ни ть ст ов ля ме".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "12 34 !!",
    "İstanbul ΣΟΦΟΣ straße ﬁn",
    "é ́ a b c  d\u0085e\x1cf\x00g",
    "漢字だけの文章です。🙂🙂 👩‍👩‍👧",
    "it's  they'll 'tis !'s\r\n\n  x <|endoftext|> <|startoftext|>y<|endoftext",
]


def generate_text(seed, n_words=120, lang="xa"):
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


def tokenize_words(text):
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


def lowered(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def table(spark, rows, schema="doc_id bigint, text string", clashing=""):
    """Create a three-partition DataFrame, adding a constant column per ``clashing`` name to test name collisions."""
    extra_cols = {name: F.lit("clash") for name in clashing.split()}
    return create_local_df(spark, rows, schema).repartition(3).withColumns(extra_cols)


def index_by_id(df):
    """Collect a DataFrame into a dict of rows keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def compute_degrees_and_components(ids, is_linked):
    """Return each node's degree and the smallest id in its connected component, checking every pair."""
    neighbours = {
        node: [other for other in ids if other != node and is_linked(node, other)]
        for node in ids
    }
    components = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return {node: (len(neighbours[node]), components[node]) for node in ids}
