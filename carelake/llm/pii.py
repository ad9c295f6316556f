"""Personal data replaced by surrogates of the same kind, without Python on the way.

Found are e-mail addresses, IPv4 addresses, payment cards, phone numbers, other long numbers,
secrets in hexadecimal, bank account numbers (IBAN) and names that follow a form of address, also
where the same text mentions them, or the family name alone, without it. One pattern for each text
cuts it into what stays and what is replaced, so each entity is replaced in place.

A surrogate comes from a keyed permutation of all texts of the same format: every digit stays a
digit, every letter a letter of its script and case, vowels stay vowels, and all other signs stay.
Being a permutation, it gives different entities different surrogates however many there are, and
an entity the same one wherever it occurs, in capitals too, so references stay intact without a
table of all entities. IPv4 addresses stay valid, card numbers keep a right (or wrong) check
digit, and a known given name becomes one of the same gender. Each word of a name is replaced by
itself, so a family name stays the same with and without a given name. `surrogate_collisions` counts
entities that share a surrogate, as a check on a whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Given names by gender; a name is replaced by another of its own list.
GIVEN_NAMES = {
    "f": ["anna", "carmen", "claire", "elena", "emma", "julia", "laura", "maria", "marie", "mary",
          "sarah", "sofia", "sophie", "susan", "ursula"],
    "m": ["carlos", "david", "hans", "james", "jean", "john", "juan", "luis", "michael", "paul",
          "peter", "pierre", "robert", "thomas", "william"],
}

#: Forms of address before a name.
TITLES = (r"(?:Mrs?|Ms|Dr|Herrn?|Frau|Mme|Monsieur|Madame|Señora?|Sra?)\.?")

#: The kinds of entities in the order in which they are tried, as Java patterns.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}"
             r"(?:\.[\p{L}\p{N}-]{1,63}){1,8}",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}"
          r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\w|\.\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
             r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}([ .-])\d{2,3}\1\d{4})(?!\w|[.,]\d)",
    "secret": r"(?<!\w)(?=\w*\d)(?:[0-9a-f]{32,128}+|[0-9A-F]{32,128}+)(?!\w)",
    "name": r"(?<!\w)" + TITLES + r" \p{Lu}\p{L}+(?:[ -]\p{Lu}\p{L}+){0,3}",
}
ANY = "|".join(f"(?:{p})" for p in KINDS.values())

#: Every entity but a name holds one of these signs; most texts have neither.
SIGNS = "[0-9@]"

#: Signs that replace one another; all others stay as they are.
PLAIN = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áâàäåéêèëíîìïóôòöúûùü", "çñß",
         "αεηιουω", "βγδζθκλμνξπρσςτφχψ", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ"]
HEXADECIMAL = ["0123456789abcdef"]
ROUNDS = 4


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def _number(key: str, *parts: Column) -> Column:
    """A keyed pseudo-random number from 0 to 2**52 - 1."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")


def _permuted(start: Column, change: Callable[[Column, Column, Column], Column],
              finish: Callable[[Column], Column]) -> Column:
    """A permutation of pairs (a, b): each part in turn is changed by what the other one holds."""
    def turn(state: Column, number: Column) -> Column:
        return _let(change(state["b"], state["a"], number), lambda b: F.struct(
            b.alias("a"), state["a"].alias("b")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(2 * ROUNDS)), start, turn, finish)


def _unpermuted(start: Column, change: Callable[[Column, Column, Column], Column],
                finish: Callable[[Column], Column]) -> Column:
    """The inverse of `_permuted`, where `change` takes back what it does there."""
    def turn(state: Column, number: Column) -> Column:
        return _let(change(state["a"], state["b"], number), lambda b: F.struct(
            state["b"].alias("a"), b.alias("b")))

    return F.aggregate(F.sequence(F.lit(2 * ROUNDS), F.lit(1)), start, turn, finish)


def _permuted_text(text: Column, alphabets: list[str], key: str) -> Column:
    """A keyed permutation of lower-case texts that keeps each sign's alphabet and place.

    The text is scrambled, each sign is moved one place on in its alphabet, and the scrambling is
    taken back. As the step between changes every text, so does the whole: none is its own surrogate.
    """
    listed = F.array(*map(F.lit, alphabets))

    def change(step: int) -> Callable[[Column, Column, Column], Column]:
        def changed(half: Column, other: Column, number: Column) -> Column:
            seed = F.sha2(F.concat_ws("|", F.lit(key), number.cast("string"),
                                      F.array_join(other, "")), 256)
            return _let(seed, lambda seed: F.transform(half, lambda sign, place: _let(
                F.get(F.filter(listed, lambda signs: F.instr(signs, sign) > 0), F.lit(0)),
                lambda signs: F.coalesce(signs.substr((F.pmod(
                    F.instr(signs, sign) - 1 + step * F.pmod(F.xxhash64(seed, place), F.lit(1 << 20)),
                    F.char_length(signs)) + 1).cast("int"), F.lit(1)), sign))))
        return changed

    moved = "".join(a[1:] + a[0] for a in alphabets)
    onward = lambda half: F.transform(half, lambda c: F.translate(c, "".join(alphabets), moved))
    signs = F.filter(F.split(text, ""), lambda c: c != "")
    return _let(signs, lambda c: _let(
        _permuted(F.struct(F.slice(c, 1, F.floor(F.size(c) / 2).cast("int")).alias("a"),
                           F.slice(c, F.floor(F.size(c) / 2).cast("int") + 1, F.size(c)).alias("b")),
                  change(1), lambda s: F.struct(onward(s["a"]).alias("a"), onward(s["b"]).alias("b"))),
        lambda s: _unpermuted(s, change(-1), lambda s: F.array_join(F.concat(s["a"], s["b"]), ""))))


def _recased(text: Column, like: Column) -> Column:
    """`text` with capitals where `like` has them (both of equal length)."""
    return F.array_join(F.zip_with(
        F.split(text, ""), F.split(like, ""),
        lambda own, other: F.when(other == F.lower(other), own).otherwise(F.upper(own))), "")


def _ip(entity: Column, key: str) -> Column:
    """Another valid address, by a keyed permutation of all of them."""
    def change(half: Column, other: Column, number: Column) -> Column:
        return F.pmod(half + _number(key, number.cast("string"), other.cast("string")),
                      F.lit(65536))

    parts = F.transform(F.split(entity, r"\."), lambda p: p.cast("long"))
    return _let(parts, lambda p: _permuted(
        F.struct((p[0] * 256 + p[1]).alias("a"), (p[2] * 256 + p[3]).alias("b")), change,
        lambda s: F.concat_ws(".", *(F.floor(s[h] / d) % 256 for h in "ab" for d in (256, 1)))))


def _check_sum(number: Column) -> Column:
    """Luhn sum modulo 10 of the digits in a text, the last one counted once."""
    digits = F.reverse(F.regexp_extract_all(number, F.lit("[0-9]"), F.lit(0)))
    values = F.transform(digits, lambda c, i: c.cast("int") * (i % 2 + 1))
    return F.aggregate(values, F.lit(0), lambda a, v: a + F.floor(v / 10).cast("int") + v % 10) % 10


def _given_name(name: Column, key: str) -> Column:
    """Another given name of the same gender, or NULL for an unknown one."""
    found = [F.when(at > 0, F.element_at(listed, (F.pmod(
        at + F.pmod(_number(key, F.lit(gender)), F.lit(len(names) - 1)), F.lit(len(names))) + 1)
        .cast("int")))
        for gender, names in GIVEN_NAMES.items()
        for listed in [F.array(*map(F.lit, names))]
        for at in [F.array_position(listed, name)]]
    return F.coalesce(*found)


def _name(name: Column, key: str) -> Column:
    """A name with each word replaced by itself."""
    known = [n for names in GIVEN_NAMES.values() for n in names]

    def other(word: Column) -> Column:
        # An unknown name that would become a known one is permuted again, so none is given twice.
        unknown = F.aggregate(F.sequence(F.lit(1), F.lit(5)), F.lower(word), lambda w, turn: F.when(
            (turn == 1) | w.isin(known), _permuted_text(w, PLAIN, key))
            .otherwise(w))
        given = _let(_given_name(F.lower(word), key), lambda g: F.when(
            word == F.upper(word), F.upper(g)).otherwise(F.initcap(g)))
        return F.coalesce(given, _recased(unknown, word))

    words = F.regexp_extract_all(name, F.lit(r"\p{L}+|\P{L}+"), F.lit(0))
    return F.array_join(F.transform(words, lambda w: F.when(
        w.rlike(r"^\p{L}"), other(w)).otherwise(w)), "")


def surrogate(entity: Column, key: str) -> Column:
    """The replacement of one entity: what its kind keeps around what is permuted."""
    def part(pattern: str, group: int = 0) -> Column:
        return F.regexp_extract(entity, pattern, group)

    def cut(head: Column, tail: Column, kind: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), head.alias("head"), tail.alias("tail"))

    none = F.lit("")
    is_a = lambda kind: entity.rlike(f"^(?:{KINDS[kind]})$")
    kept = (F.when(is_a("email"), cut(none, part(r"\.[^.]+$"), "email"))
            .when(is_a("ip"), cut(none, none, "ip"))
            .when(is_a("iban"), cut(part("^.."), none, "iban"))
            .when(is_a("card"), cut(none, part(".$"), "card"))
            .when(is_a("phone"), cut(part(r"^\+\d{1,3}[ .-]"), none, "phone"))
            .when(is_a("secret"), cut(none, none, "secret"))
            .otherwise(cut(part(f"^{TITLES} "), none, "name")))

    def build(k: Column) -> Column:
        body = entity.substr(F.char_length(k["head"]) + 1, F.char_length(entity)
                             - F.char_length(k["head"]) - F.char_length(k["tail"]))
        permuted = F.when(k["kind"] == "secret", _permuted_text(F.lower(body), HEXADECIMAL, key)
                          ).otherwise(_permuted_text(F.lower(body), PLAIN, key))
        other = _let(F.struct(body.alias("old"), permuted.alias("new")),
                     lambda b: finish(k, b["old"], b["new"]))
        return F.when(k["kind"] == "name", F.concat(k["head"], _name(body, key))).otherwise(other)

    def finish(k: Column, old: Column, new: Column) -> Column:
        off = F.pmod(_check_sum(entity) - _check_sum(F.concat(new, F.lit("0"))), F.lit(10))
        return F.concat(k["head"], F.when(k["kind"] == "card", F.concat(new, off.cast("string")))
                        .when(k["kind"] == "secret", F.when(entity.rlike("[A-F]"), F.upper(new))
                              .otherwise(new))
                        .otherwise(F.concat(_recased(new, old), k["tail"])))

    return F.when(is_a("ip"), _ip(entity, key)).otherwise(_let(kept, build))


def _pattern(text: Column) -> Column:
    """What to replace in a text, the names that it holds included; NULL where nothing can be."""
    titled = F.regexp_extract_all(text, F.lit(KINDS["name"]), F.lit(0))
    names = F.transform(titled, lambda n: F.regexp_replace(n, f"^{TITLES} ", ""))
    # In descending order, a longer name comes before its own beginning.
    mentions = _let(names, lambda n: F.array_join(F.sort_array(F.array_union(n, F.transform(
        n, lambda name: F.regexp_extract(name, r"\p{L}+$", 0))), False), "|"))
    return F.when(text.rlike(KINDS["name"]), F.concat(
        F.lit(ANY + r"|(?<!\w)(?=\p{Lu})(?:"), mentions, F.lit(r")(?!\w)"))).when(
        text.rlike(SIGNS), F.lit(ANY))


def _found(text: Column, pattern: Column) -> Column:
    """All entities of a text in order; texts that can't hold any aren't searched."""
    return F.when(pattern.isNotNull(), F.regexp_extract_all(text, pattern, F.lit(0)))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """`docs` with every entity in `text` replaced, and their number in n_entities.

    All rows and other columns stay; NULL texts stay NULL with 0 entities. The same `key` gives
    the same surrogates in every run; keep it as secret as the texts. An existing column
    n_entities is replaced.
    """
    pairs = F.arrays_zip(F.split(F.col(text), F.col("_pattern"), -1).alias("k"), F.col("_found").alias("f"))
    joined = F.array_join(F.transform(pairs, lambda p: F.concat(
        p["k"], F.when(p["f"].isNull(), "").otherwise(surrogate(p["f"], key)))), "")
    return (docs.withColumn("_pattern", _pattern(F.col(text)))
            .withColumn("_found", _found(F.col(text), F.col("_pattern")))
            .withColumns({text: F.when(F.size("_found") > 0, joined).otherwise(F.col(text)),
                          "n_entities": F.greatest(F.size("_found"), F.lit(0)).cast("long")})
            .drop("_found", "_pattern"))


def entities(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every distinct entity of the texts, for checks."""
    found = _found(F.col(text), _pattern(F.col(text)))
    return docs.select(F.explode(found).alias("entity")).distinct()


def surrogate_collisions(found: DataFrame, key: str) -> DataFrame:
    """Surrogates that several different entities share, case apart; it should be empty."""
    return (found.select(F.lower("entity").alias("entity"),
                         F.lower(surrogate(F.col("entity"), key)).alias("surrogate")).distinct()
            .groupBy("surrogate").count().where("count > 1"))
