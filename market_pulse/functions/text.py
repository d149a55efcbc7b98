"""Text columns of posts: client name, full text, ticker lists, emoji and cleaning.

All of these are built-in column expressions (regular expressions, higher
order array functions and map lookups), so they stay inside whole-stage
code generation and need no Python worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode word characters: letters, numbers and the underscore.
WORD_CHAR = r"\p{L}\p{N}_"
# Unicode white space: separators plus the ASCII and C1 control spaces.
SPACE_CHAR = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"

# Largest emoji table turned into one lookup expression.  The full Unicode
# emoji list has a few thousand sequences, far below this bound.
MAX_EMOJI_ENTRIES = 50_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _computed_once(value: Column, build: Callable[[Column], Column]) -> Column:
    """``build(value)``, with ``value`` computed once a row however often ``build`` uses it.

    A column that is written several times in one expression can be computed as often.
    """
    return F.get(F.transform(F.array(value), build), F.lit(0))


def source_name(source: Column | str) -> Column:
    """Text between the first '>' followed later by a '<' and the last '<'.

    '' when there is no such pair, null for null.
    """
    return F.regexp_extract(_col(source), r"(?s)>(.*)<", 1)


def full_text(extended_text: Column | str, short_text: Column | str) -> Column:
    """The extended text when it is not null, else the short text."""
    return F.coalesce(_col(extended_text), _col(short_text))


def symbols_to_json(symbols: Column | str) -> Column:
    """Compact JSON text of a symbol list; null stays null and an empty list gives '[]'."""
    return F.to_json(_col(symbols))


def ticker_list(symbols: Column | str) -> Column:
    """Upper-cased symbol texts joined by ',', order and repeats kept; null when none."""
    symbols = _col(symbols)
    joined = F.array_join(F.transform(symbols, lambda s: F.upper(s["text"])), ",")
    return F.when(F.size(symbols) > 0, joined)


def has_symbols(symbols: Column | str) -> Column:
    """True when the symbol list is present and not empty."""
    symbols = _col(symbols)
    return symbols.isNotNull() & (F.size(symbols) > 0)


# ---------------------------------------------------------------------------
# Emoji description

def _quote_literal(text: str) -> str:
    r"""Quote text for a Java regular expression (\Q...\E, with \E itself split)."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def emoji_lookup(emoji_names: DataFrame) -> list[tuple[str, str]]:
    """Collect the (emoji, description) lookup table, longest emoji first.

    The table is a bounded dictionary; its size is checked before it is
    embedded in the plan.
    """
    n = emoji_names.count()
    if n > MAX_EMOJI_ENTRIES:
        raise ValueError(f"emoji table has {n} entries, more than {MAX_EMOJI_ENTRIES}")
    rows = [(r["emoji"], r["description"]) for r in emoji_names.select("emoji", "description").collect()
            if r["emoji"]]
    # Longest first, so an alternation tries a whole sequence before its prefix.
    rows.sort(key=lambda r: (-len(r[0]), r[0]))
    return rows


def _first_char_class(emoji: Iterable[str]) -> str:
    """A regular-expression class that holds the first code points of ``emoji``.

    Those outside ASCII are covered by one range: it is tested for every
    character of a text, and a long list would be tried one by one.
    """
    firsts = sorted({ord(e[0]) for e in emoji})
    wide = [cp for cp in firsts if cp > 0x7F]
    span = f"\\x{{{wide[0]:X}}}-\\x{{{wide[-1]:X}}}" if wide else ""
    return "[" + "".join(f"\\x{{{cp:X}}}" for cp in firsts if cp <= 0x7F) + span + "]"


def describe_emoji(text: Column | str, lookup: list[tuple[str, str]]) -> Column:
    """Replace each emoji of ``lookup`` with ' ' + description + ' '.

    The text is scanned from the start; at each position the longest emoji
    starting there is replaced and the scan continues after it.  A regular
    expression alternation ordered longest first finds exactly those
    matches; the pieces between them are kept unchanged.
    """
    text = _col(text)
    if not lookup:
        return text
    # Positions whose character cannot start an emoji fail on one class test
    # instead of trying every alternative.
    starts = _first_char_class(e for e, _ in lookup)
    pattern = f"(?={starts})(?:" + "|".join(_quote_literal(e) for e, _ in lookup) + ")"
    names = F.create_map(*[x for e, d in lookup for x in (F.lit(e), F.lit(d))])

    def join_piece(piece: Column, found: Column) -> Column:
        # There is one piece more than emoji, so the last one is paired with null.
        name = F.concat(F.lit(" "), F.element_at(names, found), F.lit(" "))
        return F.concat(piece, F.when(found.isNotNull(), name).otherwise(F.lit("")))

    def described(text: Column) -> Column:
        pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(f"({pattern})"), 1), join_piece)
        return F.when(text.rlike(pattern), F.array_join(pieces, "")).otherwise(text)

    return _computed_once(text, described)


def clean_text(text: Column | str, lookup: list[tuple[str, str]]) -> Column:
    """Clean text for the sentiment model, after describing emoji.

    In order: delete '$' with the word characters after it; delete a leading
    'RT' and the white space after it; delete 'http' with the non-space
    characters after it; delete '#'; blank each ASCII digit; blank every
    character that is not a word character.  Case and runs of spaces stay.
    """
    s = describe_emoji(text, lookup)
    s = F.regexp_replace(s, rf"\$[{WORD_CHAR}]*", "")
    # None of these deletions makes or breaks a match of another one, so one search finds them all.
    s = F.regexp_replace(s, rf"^RT[{SPACE_CHAR}]+|http[^{SPACE_CHAR}]+|#", "")
    # Spaces, most of what is no word character, are blank already.
    return F.regexp_replace(s, rf"[0-9[^{WORD_CHAR} ]]", " ")


def words(cleaned: Column | str, stop_words: list[str]) -> Column:
    """Lower-cased runs of two or more word characters, stop words removed."""
    tokens = F.regexp_extract_all(F.lower(_col(cleaned)), F.lit(rf"([{WORD_CHAR}]{{2,}})"), 1)
    if stop_words:
        stops = sorted(set(stop_words))
        tokens = F.filter(tokens, lambda t: ~t.isin(stops))
    return tokens


def terms(word_list: Column | str) -> Column:
    """The words in order followed by each adjacent pair joined by one space."""
    def with_pairs(w: Column) -> Column:
        n = F.size(w)
        pairs = F.zip_with(F.slice(w, 1, F.greatest(n - 1, F.lit(0))),
                           F.slice(w, 2, F.greatest(n - 1, F.lit(0))),
                           lambda a, b: F.concat(a, F.lit(" "), b))
        return F.concat(w, F.when(n >= 2, pairs).otherwise(F.array().cast("array<string>")))

    return _computed_once(_col(word_list), with_pairs)
