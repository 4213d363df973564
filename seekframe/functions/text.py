"""Text analysis and text matching as JVM-side column expressions.

Tokens are the lower-cased text split on runs of white space (space, tab,
CR, LF, FF).  Punctuation stays attached to its token, so ``"kabel,"`` is a
different token from ``"kabel"``, and no Unicode normalisation is applied.

Most matches here do not build token arrays at all.  A text is rewritten once
into its *spaced form*: lower-cased, each white-space run replaced by a single
space, and padded with one space on each side.  Because tokens never contain
white space, token and phrase tests become plain substring tests on that
form, which Spark evaluates inside whole-stage code generation:

* ``t`` is a token            <=> spaced contains ``" t "``
* phrase ``a b`` occurs       <=> spaced contains ``" a b "``
* some token starts with ``w`` <=> spaced contains ``" w"``
* some token ends with ``w``   <=> spaced contains ``"w "``
* some token contains ``w``    <=> spaced contains ``"w"``
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters that separate tokens: space, tab, LF, CR, FF.
WHITESPACE_CLASS = "[ \\t\\n\\r\\f]"
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"
_WS_RUN = WHITESPACE_CLASS + "+"
_PY_WS = re.compile(r"[ \t\n\r\f]+")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def query_terms(text: str | None) -> list[str]:
    """Tokens of a query string, in order, without repeats (driver-side, tiny)."""
    if text is None:
        return []
    seen: list[str] = []
    for tok in _PY_WS.split(text.lower()):
        if tok and tok not in seen:
            seen.append(tok)
    return seen


def tokens(text: Column | str) -> Column:
    """Token array of a text: NULL stays NULL, blank text gives ``[]``."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def pieces(text: Column | str) -> Column:
    """White-space-delimited pieces of a text in their original case."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def spaced(text: Column | str) -> Column:
    """Lower-cased text with single-space separators and a space at each end."""
    body = F.regexp_replace(F.lower(_col(text)), _WS_RUN, " ")
    return F.concat(F.lit(" "), body, F.lit(" "))


def has_token(spaced_text: Column, term: str) -> Column:
    """``term`` is one of the tokens.  NULL text gives NULL (false in a filter)."""
    return spaced_text.contains(f" {term.lower()} ")


def has_phrase(spaced_text: Column, phrase: str) -> Column:
    """The phrase's tokens occur as consecutive tokens."""
    terms = [t for t in _PY_WS.split(phrase.lower()) if t]
    if not terms:
        return F.lit(None).cast("boolean")
    return spaced_text.contains(" " + " ".join(terms) + " ")


def has_prefix(spaced_text: Column, word: str) -> Column:
    """Some token starts with ``word``."""
    return spaced_text.contains(" " + word.lower())


def has_suffix(spaced_text: Column, word: str) -> Column:
    """Some token ends with ``word``."""
    return spaced_text.contains(word.lower() + " ")


def has_infix(spaced_text: Column, word: str) -> Column:
    """Some token contains ``word``."""
    return spaced_text.contains(word.lower())


def any_of(conds: Iterable[Column]) -> Column:
    conds = list(conds)
    if not conds:
        return F.lit(False)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def all_of(conds: Iterable[Column]) -> Column:
    conds = list(conds)
    if not conds:
        return F.lit(True)
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def remove_stop_words(toks: Column, stop_words: Sequence[str]) -> Column:
    """A token array without the index's stop words (compared exactly).

    Applied at match time rather than when the table is built, so a query
    can opt out of stop words without a rebuild.
    """
    if not stop_words:
        return toks
    return F.filter(toks, lambda t: ~t.isin(list(stop_words)))


def query_without_stop_words(text: str | None, stop_words: Sequence[str]) -> list[str]:
    """Query terms left after removing stop words; none left matches nothing."""
    stops = set(stop_words)
    return [t for t in query_terms(text) if t not in stops]


def match_terms(fields: Sequence[Column], terms: Sequence[str]) -> Column:
    """Every term is a token of some field (not necessarily the same one).

    ``fields`` are spaced forms.  No terms means no match.
    """
    if not terms:
        return F.lit(False)
    return all_of(any_of(F.coalesce(has_token(f, t), F.lit(False)) for f in fields) for t in terms)


def match_field(field: Column, values: Sequence[str]) -> Column:
    """One field holds all terms of any one of the values (OR of ANDs)."""
    groups = [query_terms(v) for v in values]
    groups = [g for g in groups if g]
    if not groups:
        return F.lit(False)
    return any_of(all_of(has_token(field, t) for t in g) for g in groups)


def prefix_words(query: str) -> list[str]:
    """Words of a prefix query, dropping words shorter than two UTF-8 bytes."""
    return [w for w in query_terms(query) if len(w.encode("utf-8")) >= 2]


def match_prefix(field: Column, query: str) -> Column:
    """Each remaining query word is a prefix of some token; none left -> no match."""
    words = prefix_words(query)
    if not words:
        return F.lit(False)
    return all_of(has_prefix(field, w) for w in words)


def match_wildcard(field: Column, pattern: str) -> Column:
    """``*abc`` suffix, ``abc*`` prefix, ``*abc*`` infix, else an exact token."""
    p = pattern.strip().lower()
    core = p.strip("*")
    if not core:
        return F.lit(False)
    if p.startswith("*") and p.endswith("*") and len(p) > 1:
        return has_infix(field, core)
    if p.startswith("*"):
        return has_suffix(field, core)
    if p.endswith("*"):
        return has_prefix(field, core)
    return has_token(field, core)


def term_frequency(toks: Column, term: str) -> Column:
    """Occurrences of ``term`` in a token array (0 for NULL)."""
    return F.coalesce(F.size(toks) - F.size(F.array_remove(toks, term)), F.lit(0)).cast("long")


# Position marker for "term not seen yet".
_UNSEEN = -(1 << 30)


def within_slop(toks: Column, terms: Sequence[str], slop: int | None, in_order: bool = False) -> Column:
    """Some run of ``len(terms) + slop`` consecutive tokens holds every term.

    With ``in_order`` the terms must also appear in query order inside the
    run; ``slop=None`` drops the distance limit (in order at any distance).
    Terms are made distinct, so each sits at its own position.

    One left-to-right ``aggregate`` over the tokens keeps, per term, the
    latest position seen (or, in order, the latest start of a chain of the
    terms so far), so a row costs O(tokens x terms).  Filter rows with cheap
    ``has_token`` tests first.
    """
    terms = list(dict.fromkeys(t.lower() for t in terms))
    k = len(terms)
    if k == 0:
        return F.lit(False)
    term_arr = F.array(*[F.lit(t) for t in terms])
    indexed = F.transform(toks, lambda x, i: F.struct(x.alias("t"), i.alias("i")))
    init = F.struct(F.lit(False).alias("found"), F.array_repeat(F.lit(_UNSEEN), k).alias("last"))

    def close_enough(i: Column, start: Column) -> Column:
        ok = start > F.lit(_UNSEEN)
        if slop is not None:
            ok = ok & ((i - start) <= F.lit(k + slop - 1))
        return ok

    def step(acc: Column, e: Column) -> Column:
        j = (F.array_position(term_arr, e["t"]) - 1).cast("int")
        if in_order:
            prev = F.when(j == 0, e["i"]).otherwise(F.get(acc["last"], j - 1))
            last = F.transform(
                acc["last"], lambda v, idx: F.when((idx == j) & F.coalesce(prev > F.lit(_UNSEEN), F.lit(False)), prev).otherwise(v)
            )
            ok = (j == F.lit(k - 1)) & close_enough(e["i"], F.get(last, k - 1))
        else:
            last = F.transform(acc["last"], lambda v, idx: F.when(idx == j, e["i"]).otherwise(v))
            ok = (j >= 0) & close_enough(e["i"], F.array_min(last))
        return F.struct((acc["found"] | F.coalesce(ok, F.lit(False))).alias("found"), last.alias("last"))

    return F.aggregate(indexed, init, step, lambda acc: acc["found"])


def within_order(toks: Column, terms: Sequence[str]) -> Column:
    """Terms appear in query order at any distance."""
    return within_slop(toks, terms, None, in_order=True)


def _java_quote(term: str) -> str:
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def highlight(text: Column | str, terms: Sequence[str], open_tag: str = "<b>", close_tag: str = "</b>") -> Column:
    """Wrap each white-space-delimited piece whose lower case is a term.

    Everything else, case and white space included, is left as it is.
    """
    terms = [t for t in dict.fromkeys(x.lower() for x in terms) if t]
    if not terms:
        return _col(text)
    alt = "|".join(_java_quote(t) for t in terms)
    pattern = f"(?<![^ \\t\\n\\r\\f])(?iu:{alt})(?![^ \\t\\n\\r\\f])"
    repl = open_tag.replace("\\", "\\\\").replace("$", "\\$") + "$0" + close_tag.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(_col(text), pattern, repl)


def summarize(
    text: Column | str,
    terms: Sequence[str],
    block: int = 20,
    fragments: int = 3,
    separator: str = "... ",
) -> Column:
    """Replace a text by its best blocks of ``block`` pieces.

    Blocks are ranked by hits (pieces whose lower case is a term), earlier
    first on ties; the best ``fragments`` are joined in text order with
    ``separator``.  A text without hits gives its first block only.
    """
    terms_arr = F.array(*[F.lit(t.lower()) for t in dict.fromkeys(terms)]) if terms else F.array().cast("array<string>")

    def bound(value: Column, use: Callable[[Column], Column]) -> Column:
        """``use(value)`` with ``value`` computed once, however often it is read."""
        return F.transform(F.array(value), use)[0]

    def in_blocks(ps: Column) -> Column:
        last = F.greatest(F.ceil(F.size(ps) / F.lit(block)).cast("int"), F.lit(1)) - 1
        return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(ps, b * block + 1, F.lit(block)))

    def best(blocks: Column) -> Column:
        hits = F.transform(
            blocks,
            # Ascending order puts more hits first, then earlier blocks.
            lambda ps, b: F.struct((-F.size(F.filter(ps, lambda p: F.array_contains(terms_arr, F.lower(p))))).alias("less"), b.alias("b")),
        )
        ranked = F.slice(F.array_sort(hits), 1, fragments)
        chosen = bound(ranked, lambda r: F.when(r[0]["less"] < 0, F.array_sort(F.transform(r, lambda x: x["b"]))).otherwise(F.array(F.lit(0))))
        return F.array_join(F.transform(chosen, lambda b: F.array_join(F.get(blocks, b), " ")), separator)

    return F.when(_col(text).isNotNull(), bound(pieces(text), lambda ps: bound(in_blocks(ps), best)))
