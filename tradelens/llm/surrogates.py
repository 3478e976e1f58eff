"""Replace personal data and secrets by surrogates of the same form.

A surrogate depends on a key and on the entity alone, so an entity reads the
same wherever it occurs, and nobody without the key can tell what it was.
Letters become letters of the same script and case, digits digits, and
separators stay. A title such as Mrs keeps the name after it of the same gender.
Only built-in functions are used.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.session import checkpoint_root

# A name has any number of words, initials and particles; an initial has a word after it.
PARTICLE = r"(?:(?:von|vom|van|zu|zur|der|den|ten|ter|de|del|della|di|da|dos|du|la|le|el|al|bin|ibn|y) )"
NAME_WORD = r"(?:\p{Lu}[\p{L}'’-]+|\p{Lu}\.?(?= ?(?:\p{Lu}|" + PARTICLE + ")))"
# Kinds of entities by pattern, in order of preference. The parts before and
# after the parentheses' match stay as they are.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){0,8}\.\p{L}{2,24}",
    "access_key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "password": r"(?i:\b(?:password|passwd|pwd|token|secret|api_?key)\s{0,3}[=:]\s{0,3})[\"']?[^\s\"']{6,}+[\"']?",
    "ip_address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)",
    "card": r"(?<![\w-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,4}(?![\w-])",
    "national_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "name": r"\b(?:Mrs|Mr|Ms|Miss|Herr|Frau|Madame|Monsieur|Señora|Señor)\b\.? " + f"{PARTICLE}*{NAME_WORD}(?: ?{PARTICLE}*{NAME_WORD})*",
}
CARD = f"^{KINDS['card']}$"
KEPT_START = r"^(?:\d(?=\d{3}[ -]?\d{4}[ -]?\d{4})|(?:AKIA|ASIA)|(?i:(?:password|passwd|pwd|token|secret|api_?key)\s{0,3}[=:]\s{0,3})|\+\d{1,3}|(?:Mrs|Mr|Ms|Miss|Herr|Frau|Madame|Monsieur|Señora|Señor)\b\.? )"
KEPT_END = r"\.\p{L}{2,24}$"
FEMALE_TITLE = r"^(?:Mrs|Ms|Miss|Frau|Madame|Señora)\b"
TITLED = r"(?:Mrs|Mr|Ms|Miss|Herr|Frau|Madame|Monsieur|Señora|Señor)\b\.? "
TITLE = "^" + TITLED
# Letters that stand in for the letters of each script and case.
ALPHABETS = {
    r"[0-9]": "0123456789",
    r"[a-f]": "abcdef",
    r"[g-z]": "ghijklmnopqrstuvwxyz",
    r"[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"[à-öø-ÿ]": "àáâãäåçèéêëìíîïñòóôõöùúûü",
    r"[À-ÖØ-Þ]": "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜ",
    r"[\p{IsCyrillic}&&\p{Lu}]": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"[\p{IsGreek}&&\p{Lu}]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{IsHan}": "安白程丁方高何江康李林马宁彭钱任沈唐王吴徐杨张周",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
MARK = "\ufdd0"
# What a text must hold for any kind to match; quick to look for.
SIGNS = "[@0-9=:]|M[rsi]|Herr|Frau|Madame|Monsieur|Señor"
ANY_KIND = "|".join(f"(?:{p})" for p in KINDS.values())
# Attempts in an entity's own form; each further one makes the surrogate longer.
SAME_LENGTH_ATTEMPTS = 3


def _swapped(text: Column, digest: Column) -> Column:
    """Each letter and digit replaced by one of its own alphabet."""

    def swap(char: Column, at: Column) -> Column:
        drawn = F.conv(F.substring(digest, (at * 5) % 59 + 1, F.lit(5)), 16, 10).cast("int") + at
        out = char
        for pattern, alphabet in reversed(ALPHABETS.items()):
            own = F.substring(F.lit(alphabet), drawn % len(alphabet) + 1, F.lit(1))
            out = F.when(char.rlike(pattern), own).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, ""), swap), "")


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The stand-in for an entity; another attempt gives another one.

    Later attempts add letters or digits, so that a form with few surrogates
    does not run out of them.
    """
    draw = lambda part: F.sha2(F.concat_ws("\x00", F.lit(key), attempt.cast("string"), part).cast("binary"), 256)
    digest = draw(entity)
    start, end = F.regexp_extract(entity, KEPT_START, 0), F.when(entity.contains("@"), F.regexp_extract(entity, KEPT_END, 0)).otherwise("")
    middle = F.substring(entity, F.length(start) + 1, F.length(entity) - F.length(start) - F.length(end))
    more = F.greatest(attempt - SAME_LENGTH_ATTEMPTS, F.lit(0))
    middle = F.concat(middle, F.repeat(F.when(middle.rlike("[0-9]"), "0").otherwise("z"), more))
    plain = F.concat(start, _swapped(middle, digest), end)

    octet = lambda _, i: (F.conv(F.substring(digest, i * 4 + 1, F.lit(4)), 16, 10).cast("int") % 254 + 1).cast("string")
    address = F.array_join(F.transform(F.split(entity, r"\."), octet), ".")

    # Given names end in -a after a female title and in -o after a male one.
    ending = F.when(entity.rlike(FEMALE_TITLE), F.lit("$1a$2")).otherwise(F.lit("$1o$2"))
    # Each word of a name has its own stand-in, so that a surname alone still refers to its bearer.
    words = F.array_join(F.transform(F.split(middle, " "), lambda word: _swapped(word, draw(word))), " ")
    name = F.concat(start, F.regexp_replace(words, F.lit(r"^(\p{Lu}[\p{L}'’-]*)[a-z]( .+)$"), ending))
    # The last digit of a card number is a check on the others.
    body = F.substring(plain, F.lit(1), F.length(plain) - 1)
    digits = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string"))
    check = F.filter(digits, lambda d: F.call_function("luhn_check", F.concat(F.regexp_replace(body, "[ -]", ""), d)))
    card = F.concat(body, F.try_element_at(check, F.lit(1)))

    is_address = entity.rlike("^" + KINDS["ip_address"] + "$")
    return F.when(is_address, address).when(entity.rlike(CARD), card).when(entity.rlike(TITLE), name).otherwise(plain)


def _parts(text: Column) -> Column:
    """The text cut at its entities, which have the odd places.

    Surnames of people named with a title are entities wherever the text has them.
    """
    clean = F.replace(F.coalesce(text, F.lit("")), F.lit(MARK), F.lit(""))
    marked = F.when(clean.rlike(SIGNS), F.regexp_replace(clean, f"({ANY_KIND})", f"{MARK}$1{MARK}")).otherwise(clean)
    surnames = F.array_distinct(F.regexp_extract_all(marked, F.lit(f"{MARK}{TITLED}[^{MARK}]*?([\\p{{L}}'’-]{{2,}}){MARK}"), F.lit(1)))
    bare = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(surnames, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    again = F.regexp_replace(clean, F.concat(F.lit(f"({ANY_KIND}|"), bare, F.lit(")")), F.lit(f"{MARK}$1{MARK}"))
    return F.split(F.when(clean.rlike(TITLED) & (F.size(surnames) > 0), again).otherwise(marked), MARK)


def _is_entity(part: Column, at: Column) -> Column:
    """Whether a part is an entity; a long number with a wrong check digit is none."""
    return (at % 2 == 1) & (~part.rlike(CARD) | F.call_function("luhn_check", F.regexp_replace(part, "[ -]", "")))


def _settled(entities: DataFrame, key: str) -> DataFrame:
    """Entities that need another attempt than the first, with that attempt.

    Two entities may not share a surrogate, and no surrogate may be an entity
    of the corpus. Of those that clash, the first in order keeps its surrogate.
    """
    names = entities.select("entity")
    current = entities.select("entity", F.lit(0).alias("attempt"), surrogate(F.col("entity"), key, F.lit(0)).alias("surrogate")).checkpoint()
    for attempt in itertools.count(1):
        keepers = current.groupBy("surrogate").agg(F.min(F.struct("attempt", "entity")).alias("keeper"))
        judged = current.join(keepers, "surrogate").join(names.select(F.col("entity").alias("surrogate"), F.lit(True).alias("real")), "surrogate", "left")
        clashes = judged.where(F.col("real") | (F.col("keeper.entity") != F.col("entity"))).select("entity").checkpoint()
        if clashes.isEmpty():
            break
        again = clashes.select("entity", F.lit(attempt).alias("attempt"), surrogate(F.col("entity"), key, F.lit(attempt)).alias("surrogate"))
        current = current.join(clashes, "entity", "left_anti").union(again).checkpoint()
    return current.where("attempt > 0").select("entity", "attempt")


def replace_personal_data(documents: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """The documents with every detected entity replaced, and ``replaced``, the
    number of replacements.

    Different entities get different surrogates, checked over the whole corpus;
    equal ones get the same in every document. A null text stays null with 0
    replacements, and a text without entities stays as it is. A column that is
    already called ``replaced`` gives way.
    """
    checkpoint_root(documents.sparkSession)
    text = F.col(text_column).cast("string")
    entities = documents.select(F.explode(F.filter(_parts(text), _is_entity)).alias("entity")).distinct().checkpoint()
    attempts = _settled(entities, key).checkpoint()

    cut = documents.withColumn("__parts", _parts(text))
    attempt = lambda _: F.lit(0)
    if not attempts.isEmpty():
        # Few texts name an entity that clashed; they carry its attempt along.
        found = documents.select(text.alias("t")).select(F.xxhash64("t").alias("__text_key"), F.explode(F.array_distinct(F.filter(_parts(F.col("t")), _is_entity))).alias("entity"))
        pairs = found.distinct().join(attempts, "entity").groupBy("__text_key").agg(F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("__attempts"))
        cut = cut.withColumn("__text_key", F.xxhash64(text)).join(pairs, "__text_key", "left")
        attempt = lambda p: F.coalesce(F.try_element_at(F.col("__attempts"), p), F.lit(0))
    swapped = F.transform("__parts", lambda p, i: F.when(_is_entity(p, i), surrogate(p, key, attempt(p))).otherwise(p))
    count = F.size(F.filter("__parts", _is_entity))
    clean = F.when(count > 0, F.array_join(swapped, "")).otherwise(F.col(text_column))
    columns = [clean.alias(c) if c == text_column else F.col(f"`{c}`") for c in documents.columns if c != "replaced"]
    return cut.select(*columns, count.alias("replaced"))
