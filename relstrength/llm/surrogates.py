"""Replacing personal data and secrets by surrogates of the same kind.

E-mail addresses, phone numbers, card and account numbers, IP addresses, keys
and titled names are found by pattern. Each value gets a replacement that follows
from a secret key: of the same type and format, check digits included, in the same
script, given names with the gender of their title. Names are replaced word by
word, also where they recur in the document without a title. The same value,
however it is written, gets the same replacement everywhere. All values of the corpus are checked against each other:
where two replacements agree, or one is another person's real value, a further
draw is made until all are distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relstrength.functions.lineage import Workspace

_START, _END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
#: Titles that tell a gender: English, German, French, Spanish, Russian.
FEMALE = "Mrs|Ms|Miss|Frau|Mme|Madame|Señora|Sra|госпожа|г-жа"
MALE = "Mr|Sir|Herr|Monsieur|Señor|Sr|господин|г-н"
NEUTRAL = "Dr|Prof|Professor"
_TITLE = rf"^(?:{FEMALE}|{MALE}|{NEUTRAL})\.? "
_WORD = r"\p{Lu}[\p{L}'’-]*\p{L}"
_NAME = rf"\.? {_WORD}(?: {_WORD})*" + _END
#: In order: where two kinds fit, the first is taken.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "address": _START + r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)" + r"(?!\.?\d)",
    "phone": r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}" + _END
    + r"|(?<![\p{L}\p{N}+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}" + _END + "|" + _START + r"\d{3}[ .-]\d{3}[ .-]\d{4}" + _END,
    "card": _START + r"(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})" + _END,
    "number": _START + r"\d{3}-\d{2}-\d{4}" + _END,
    "account": _START + r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?" + _END,
    "secret": _START + r"(?:[0-9a-f]{32,128}|[0-9A-F]{32,128}|AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9-]{20,100})" + _END,
    "woman": _START + rf"(?:{FEMALE})" + _NAME,
    "man": _START + rf"(?:{MALE})" + _NAME,
    "person": _START + rf"(?:{NEUTRAL})" + _NAME,
}
TITLED = ("woman", "man", "person")
# The groups of a card's separators are the only ones.
PATTERN = "|".join(f"(?:{p})" for p in KINDS.values())
#: What keys begin with, by which their kind is known.
_KEY_PREFIX = "^(?:AKIA|gh[pousr]_|sk-)"
#: A plus and a country's calling code.
CALLING_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_DIGITS, _LATIN, _CYRILLIC, _GREEK = "0123456789", "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя", "αβγδεζηθικλμνξοπρστυφχψω"
_VOWELS, _OPENINGS = {_LATIN: "aeiou", _CYRILLIC: "аеиоу"}, {_LATIN: "bdfgklmnprstv", _CYRILLIC: "бвгдклмнпрстз"}


def _let(value: Column, then) -> Column:
    """``then`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _remainder(account: Column) -> Column:
    """An account number, its first four characters moved to the end, modulo 97; letters count from 10."""
    moved = F.upper(F.concat(F.substring(account, 5, 99), F.substring(account, 1, 4)))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.pmod(F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55), F.lit(97))

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), step)


def _kind(value: Column) -> Column:
    """The kind of a found value: ``word`` for part of a name, ``none`` for a number whose check digits are wrong."""
    found = F.lit("word")
    for kind in reversed(KINDS):
        found = F.when(value.rlike(f"^(?:{KINDS[kind]})$"), kind).otherwise(found)
    joined = F.regexp_replace(value, "[ -]", "")
    wrong = ((found == "card") & ~F.call_function("luhn_check", joined)) | ((found == "account") & (_remainder(joined) != 1))
    return F.when(wrong, "none").otherwise(found)


def _core(value: Column, kind: Column) -> Column:
    """What ways of writing a value have in common: no separators or case."""
    joined = F.regexp_replace(value, r"[^\p{L}\p{N}+]", "")
    return F.when(kind == "secret", value).otherwise(F.lower(F.when(kind.isin("phone", "number", "card", "account"), joined).otherwise(value)))


def _name_words(value: Column) -> Column:
    return F.split(F.regexp_replace(value, _TITLE, ""), " ")


def _digest(key: str, kind: Column, core: Column, draw: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), kind, core, draw.cast("string")), 512)


def _drawn(digest: Column, i: Column, letters: str) -> Column:
    """The ``i``-th letter drawn; 32 bits of the digest for each of the first places."""
    at = F.pmod(i * 3, F.lit(120)) + 1
    number = F.conv(F.substring(digest, at, F.lit(6)), 16, 10).cast("long") + F.floor(i / 40)
    return F.substring(F.lit(letters), (F.pmod(number, F.lit(len(letters))) + 1).cast("int"), F.lit(1))


def _same_shape(value: Column, digest: Column, hexadecimal: Column) -> Column:
    """Each letter and digit replaced within its class; all else stays."""

    def step(state: Column, c: Column) -> Column:
        i, low = state["i"], F.lower(c)
        letter = (
            F.when(hexadecimal, _drawn(digest, i, "abcdef"))
            .when(low.rlike(r"^\p{IsCyrillic}$"), _drawn(digest, i, _CYRILLIC))
            .when(low.rlike(r"^\p{IsGreek}$"), _drawn(digest, i, _GREEK))
            .otherwise(_drawn(digest, i, _LATIN))
        )
        new = F.when(c.rlike(r"^\p{N}$"), _drawn(digest, i, _DIGITS)).when(c != low, F.upper(letter)).when(c.rlike(r"^\p{L}$"), letter)
        return F.struct((i + new.isNotNull().cast("int")).alias("i"), F.concat(state["out"], F.coalesce(new, c)).alias("out"))

    start = F.struct(F.lit(0).alias("i"), F.lit("").alias("out"))
    return F.aggregate(F.filter(F.split(value, ""), lambda c: c != ""), start, step, lambda s: s["out"])


def _phone(value: Column, digest: Column, core: Column, draw: Column) -> Column:
    """New digits for ``core``, its calling code kept, written in the format of ``value``.

    Late draws are longer, as short numbers can run out.
    """
    code = F.regexp_extract(core, CALLING_CODE, 0)
    longer = F.repeat(F.lit("0"), F.floor(draw / 8).cast("int"))
    rest = F.concat(F.substring(core, F.length(code) + 1, F.length(core)), longer)
    digits = F.regexp_replace(F.concat(code, _same_shape(rest, digest, F.lit(False))), r"\+", "")

    def step(state: Column, c: Column) -> Column:
        digit, left = c.rlike("^[0-9]$"), state["left"]
        new = F.when(digit, F.substring(left, 1, 1)).otherwise(c)
        left = F.when(digit, F.substring(left, F.lit(2), F.length(left))).otherwise(left)
        return F.struct(left.alias("left"), F.concat(state["out"], new).alias("out"))

    # The digits are part of the state, as each step would draw them again otherwise.
    start = F.struct(digits.alias("left"), F.lit("").alias("out"))
    return F.aggregate(F.filter(F.split(value, ""), lambda c: c != ""), start, step, lambda s: F.concat(s["out"], s["left"]))


def _word(word: Column, digest: Column, draw: Column) -> Column:
    """A name word as syllables of its script, each a consonant and a vowel; later draws are longer."""

    def built(letters: str) -> Column:
        syllable = lambda k: F.concat(_drawn(digest, k * 2, _OPENINGS[letters]), _drawn(digest, k * 2 + 1, _VOWELS[letters]))
        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(2) + F.floor(draw / 4).cast("int")), syllable), "")

    return F.when(word.rlike(r"^\p{IsCyrillic}"), built(_CYRILLIC)).otherwise(built(_LATIN))


def _given(word: Column, new: Column, women: Column, men: Column) -> Column:
    """A given name ends by gender, as no other does; the case follows ``word``."""
    cyrillic = word.rlike(r"^\p{IsCyrillic}")
    ending = F.when(F.array_contains(women, word), F.when(cyrillic, "нна").otherwise("nna")).when(
        F.array_contains(men, word), F.when(cyrillic, "н").otherwise("n")
    )
    whole = F.concat(new, F.coalesce(ending, F.lit("")))
    return F.when((word == F.upper(word)) & (F.length(word) > 1), F.upper(whole)).otherwise(F.initcap(whole))


def _card(value: Column, digest: Column) -> Column:
    """The first digit stays, the last makes the number valid."""
    body = F.concat(F.substring(value, 1, 1), _same_shape(F.substring(value, F.lit(2), F.length(value) - 2), digest, F.lit(False)))
    last = lambda b: F.get(F.filter(F.array(*map(F.lit, _DIGITS)), lambda d: F.call_function("luhn_check", F.concat(F.regexp_replace(b, "[ -]", ""), d))), F.lit(0))
    return _let(body, lambda b: F.concat(b, last(b)))


def _account(value: Column, digest: Column) -> Column:
    """The country stays, the check digits fit the new number."""
    country = F.substring(value, 1, 2)
    check = lambda rest: F.lpad((98 - _remainder(F.concat(country, F.lit("00"), F.regexp_replace(rest, " ", "")))).cast("string"), 2, "0")
    return _let(_same_shape(F.substring(value, 5, 99), digest, F.lit(False)), lambda rest: F.concat(country, check(rest), rest))


def _surrogate(value: Column, kind: Column, core: Column, draw: Column, key: str) -> Column:
    digest = _digest(key, kind, core, draw)
    prefix = F.regexp_extract(value, _KEY_PREFIX, 0)
    secret = F.concat(prefix, _same_shape(F.regexp_replace(value, _KEY_PREFIX, ""), digest, F.lower(value).rlike("^[0-9a-f]+$")))
    octets = F.transform(F.sequence(F.lit(1), F.lit(7), F.lit(2)), lambda i: (F.pmod(F.conv(F.substring(digest, i * 4, F.lit(4)), 16, 10).cast("long"), F.lit(254)) + 1).cast("string"))
    ending = F.regexp_extract(value, r"\.[\p{L}\p{N}-]+$", 0)
    address = F.concat(
        F.when(draw > 4, F.substring(digest, 100, 8)).otherwise(""), _same_shape(F.regexp_replace(value, r"\.[\p{L}\p{N}-]+$", ""), digest, F.lit(False)), ending
    )
    return (
        F.when(kind == "address", F.array_join(octets, "."))
        .when(kind == "email", address)
        .when(kind == "phone", _phone(value, digest, core, draw))
        .when(kind == "word", _word(value, digest, draw))
        .when(kind == "secret", secret)
        .when(kind == "card", _card(value, digest))
        .when(kind == "account", _account(value, digest))
        .otherwise(_same_shape(value, digest, F.lit(False)))
    )


def _draws(values: DataFrame, key: str, work: Workspace) -> DataFrame:
    """The values (kind, core) whose first draw clashes, with the draw that doesn't."""
    now, step = work.save(values.withColumn("draw", F.lit(0)), "draws_0"), 0
    while True:
        made = now.withColumn("made", F.lower(_surrogate(F.col("core"), F.col("kind"), F.col("core"), F.col("draw"), key)))
        real = now.select(F.col("kind").alias("of"), F.lower("core").alias("real")).distinct()
        first = made.groupBy(F.col("kind").alias("in"), F.col("made").alias("same")).agg(F.min(F.struct("draw", "core")).alias("first"))
        checked = made.join(real, (F.col("kind") == F.col("of")) & (F.col("made") == F.col("real")), "left").join(
            first, (F.col("kind") == F.col("in")) & (F.col("made") == F.col("same"))
        )
        clash = F.col("real").isNotNull() | (F.struct("draw", "core") != F.col("first"))
        step += 1
        following = work.save(checked.select("kind", "core", (F.col("draw") + clash.cast("int")).alias("draw"), clash.alias("clash")), f"draws_{step}")
        work.drop(f"draws_{step - 1}")
        now = following.drop("clash")
        if not following.filter("clash").limit(1).count():
            return now.filter("draw > 0")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced`` added.

    ``key`` is secret: with it, anyone can test a guess. Equal values get equal
    surrogates over the whole corpus, different values different ones. Card and
    account numbers count only with right check digits, so other rows of digits
    stay. Null, empty and clean texts stay as they are. Rows equal in id and text
    come out alike; an empty table gives no rows. Other columns may have any name;
    an existing column ``n_replaced`` is replaced. Originals are stored only while
    this runs.
    """
    work, columns = Workspace(docs.sparkSession), [c for c in docs.columns if c != "n_replaced"]
    own = docs.select(F.col("text").cast("string").alias("text"), F.col("doc_id").cast("long").alias("id"), F.struct(*columns).alias("row"))
    # Names that a title gives away are looked for again, without it, in the same document.
    first = F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))
    titled = lambda titles: F.filter("first", lambda v: v.rlike(rf"^(?:{titles})\.? \p{{Lu}}"))
    given = lambda titles: F.transform(F.filter(titled(titles), lambda v: F.size(_name_words(v)) > 1), lambda v: F.get(_name_words(v), F.lit(0)))
    names = F.array_distinct(F.flatten(F.transform(titled(f"{FEMALE}|{MALE}|{NEUTRAL}"), _name_words)))
    found = own.select("*", first.alias("first")).select("*", names.alias("names"), given(FEMALE).alias("women"), given(MALE).alias("men"))
    again = F.concat(F.lit(PATTERN + "|" + _START + "(?:"), F.array_join("names", "|"), F.lit(")" + _END))
    found = found.withColumn("pattern", F.when(F.size("names") > 0, again))
    values = F.when(F.col("pattern").isNotNull(), F.regexp_extract_all("text", F.col("pattern"), F.lit(0))).otherwise(F.col("first"))
    # Stored, as the search costs far more than writing the texts and four steps need its result.
    found = work.save(found.withColumn("found", values).drop("text", "first", "names"), "found").withColumn("text", F.col("row.text").cast("string"))
    has_any = F.coalesce(F.size("found"), F.lit(0)) > 0
    marked = found.filter(has_any).withColumn("hash", F.xxhash64("text"))
    part = lambda kind, core: F.struct(kind.alias("kind"), core.alias("core"))

    def parts(value: Column) -> Column:
        """What is drawn for: each word of a name, or the value."""
        words = F.transform(_name_words(value), lambda w: part(F.lit("word"), F.lower(w)))
        return _let(_kind(value), lambda kind: F.when(kind.isin("word", *TITLED), words).otherwise(F.array(part(kind, _core(value, kind)))))

    drawn = marked.select("id", "hash", F.explode(F.array_distinct(F.flatten(F.transform("found", parts)))).alias("part"))
    drawn = drawn.select("id", "hash", "part.*").filter("kind <> 'none'")
    redrawn = _draws(drawn.select("kind", "core").distinct(), key, work)
    name = F.concat_ws("\x1f", "kind", "core")
    again = drawn.distinct().join(redrawn, ["kind", "core"]).groupBy(F.col("id").alias("of"), F.col("hash").alias("of_hash"))
    again = again.agg(F.map_from_entries(F.collect_list(F.struct(name, "draw"))).alias("draws"))

    def new(value: Column, kind: Column) -> Column:
        core = _core(value, kind)
        draw = F.coalesce(F.try_element_at(F.col("draws"), F.concat_ws("\x1f", kind, core)), F.lit(0))
        return _surrogate(value, kind, core, draw, key)

    def replaced(value: Column) -> Column:
        words = F.transform(_name_words(value), lambda w: _given(w, new(w, F.lit("word")), F.col("women"), F.col("men")))
        named = F.concat(F.regexp_extract(value, _TITLE, 0), F.array_join(words, " "))
        return _let(_kind(value), lambda kind: F.when(kind == "none", value).when(kind.isin("word", *TITLED), named).otherwise(new(value, kind)))

    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("of_hash"))
    joined = marked.join(again, same, "left").withColumn("new", F.transform("found", replaced))
    kept = F.split("text", F.coalesce("pattern", F.lit(PATTERN)), F.lit(-1)).alias("kept")
    text = F.array_join(F.transform(F.arrays_zip(kept, "new"), lambda p: F.concat(p["kept"], F.coalesce(p["new"], F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip("found", "new"), lambda p: p["found"] != p["new"])).cast("long")
    rewritten = joined.select("row", text.alias("text"), changed.alias("n_replaced"))
    result = found.filter(~has_any).select("row", "text", F.lit(0).cast("long").alias("n_replaced")).union(rewritten)
    result = work.save(result.select(F.col("row").withField("text", F.col("text")).alias("row"), "n_replaced"), "replaced")
    work.drop(*work.written - {"replaced"})
    return result.select("row.*", "n_replaced")
