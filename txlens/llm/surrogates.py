"""Personal data replaced by surrogates of the same kind.

E-mail addresses, phone, card, bank account and social security numbers, IP
addresses, access keys, passwords, and names after a title or an introduction are
found by pattern. Each word of such a name is replaced wherever it stands in the
document, with or without the title. Every different entity gets one
surrogate, drawn from a keyed hash: the same entity reads the same in all
documents, different entities stay different, and without the key no surrogate
can be traced back. Letters stay letters of their script and case, digits stay
digits, punctuation stays, card and account numbers keep valid check digits, and
a name becomes another name of the title's gender, or one for any gender where
nothing tells it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.llm.staging import stage

# Titles in English, German, French, Spanish and Russian that tell a gender.
MALE_TITLES = "Mr|Herr|Monsieur|Señor|Господин"
FEMALE_TITLES = "Mrs|Ms|Frau|Madame|Señora|Госпожа"
# Titles and introductions in the same languages that tell none.
NEUTRAL_TITLES = "Dr|Prof|Doctor|Professor|Docteur|Professeur|Doctora|Profesor|Profesora|Доктор|Профессор"
INTRODUCTIONS = (
    "My name is|my name is|Mein Name ist|mein Name ist|Ich heiße|ich heiße|Je m'appelle|je m'appelle"
    "|Me llamo|me llamo|Меня зовут|меня зовут"
)
# Replacement names by gender and script; a keyed hash picks one and adds an ending.
NAMES = {
    "male latin": ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Leo", "Martin", "Oscar"],
    "female latin": ["Alma", "Bella", "Clara", "Diana", "Emma", "Flora", "Helena", "Julia", "Laura", "Marta"],
    "male cyrillic": ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Лев", "Марк", "Олег", "Пётр"],
    "female cyrillic": ["Анна", "Вера", "Галина", "Дарья", "Елена", "Инна", "Лидия", "Мария", "Нина", "Ольга"],
    "person latin": ["Alex", "Billie", "Casey", "Charlie", "Jamie", "Kim", "Morgan", "Robin", "Sam", "Toni"],
    "person cyrillic": ["Валя", "Женя", "Ника", "Паша", "Саша", "Слава", "Тоша", "Шура", "Ясна", "Миша"],
}
LATIN_ENDINGS = ["berg", "feld", "holm", "land", "mont", "ridge", "stone", "vale", "wood", "worth"]
CYRILLIC_ENDINGS = ["бор", "град", "дол", "лес", "луг", "мир", "пол", "ров", "яр", "озер"]

PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    # Eight groups, or two and more before a gap; with a digit, as some words are hexadecimal.
    "ip6": r"(?<![\w:])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![\w:])",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?:[A-Z0-9]{1,3}| [A-Z0-9]{0,2}\d)?(?!\w)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d(?:[ .()/-]{0,2}\d){7,14}"
    r"|(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]\d{3,4}[ .-]\d{3,4})(?!\w)",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "key": r"(?<!\w)(?:AKIA[0-9A-Z]{16}|(?=[a-f]*\d)[0-9a-f]{32,64})(?!\w)",
    "password": r"(?<=password[=:])[^\s\"']+",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
# One word of a name, such as McDonald, O'Brien or Smith-Jones, without a possessive s.
# Runs of letters are taken whole and parts are limited, as every repeat of a group needs room on the stack.
NAME = r"\p{Lu}(?:[\p{L}\p{M}]++|['’-](?!s(?!\p{L}))(?=\p{L})){1,32}"
# What may stand between the words of a name: further titles, initials and small words.
LINKS = rf"(?:(?:(?:{NEUTRAL_TITLES})\b\.?|\p{{Lu}}\.|van|von|der|den|de|la|le|du|di|da|del) ?){{0,8}}"
TITLE = rf"(?<!\w)({MALE_TITLES}|{FEMALE_TITLES})\.? $"


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with the personal data in text replaced, and n_replaced, the number of places.

    ``secret`` keys the surrogates; runs with one secret agree on what they
    replace unless a collision had to be resolved. ``docs`` needs a text
    column; all rows and columns are kept, but an existing n_replaced is
    overwritten. NULL and empty texts stay as they are with 0 places.
    """
    names = [name for name in docs.columns if name != "n_replaced"]
    numbered = docs.select(F.struct(*(F.col(f"`{name}`") for name in names)).alias("doc"))
    numbered = numbered.select(
        "doc",
        _names(MALE_TITLES).alias("male"),
        _names(FEMALE_TITLES).alias("female"),
        _names(f"{NEUTRAL_TITLES}|{INTRODUCTIONS}", first_is_sure=False).alias("person"),
    )
    numbered = numbered.withColumn("pattern", _pattern())
    found = F.when(_may_hold_entities(F.col("doc.text")), F.regexp_extract_all("doc.text", F.col("pattern"), 0))
    marked = numbered.withColumn("found", F.coalesce(found, F.array().cast("array<string>")))
    touched = stage(
        marked.where(F.size("found") > 0)
        .withColumn("between", F.split("doc.text", F.col("pattern"), -1))
        .withColumn("row", F.monotonically_increasing_id()),
        "texts-with-entities",
    )
    places = touched.select(
        "row", "between", "male", "female", "person", F.posexplode("found").alias("place", "value")
    ).select(
        "row", "place", "value", _kind(F.get("between", F.col("place"))).alias("kind")
    )
    chosen = surrogates(places.select("kind", "value").distinct(), secret)
    replaced = (
        places.join(chosen, ["kind", "value"])
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("new"))
    )
    text = F.array_join(
        F.zip_with("between", "new", lambda text, new: F.concat(text, F.coalesce(new["surrogate"], F.lit("")))), ""
    )
    done = touched.join(replaced, "row").select("doc", text.alias("new_text"), F.size("new").alias("n_replaced"))
    kept = marked.where(F.size("found") == 0).select(
        "doc", F.col("doc.text").alias("new_text"), F.lit(0).alias("n_replaced")
    )
    return kept.union(done).select(
        *(F.col("new_text" if name == "text" else f"doc.`{name}`").alias(name) for name in names), "n_replaced"
    )


def surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """(kind, value, surrogate) for different entities, with no surrogate twice and none that is real.

    Entities whose surrogate is taken draw again, all but the first of them.
    """
    # Drawing takes far longer than reading, so it is spread over tasks however few bytes there are.
    tasks = int(entities.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    waiting = stage(entities, "entities")
    real = waiting.select(F.col("value").alias("surrogate")).distinct()
    settled = None
    attempt = 0
    while True:
        drawn = waiting.repartition(tasks, "kind", "value").select("kind", "value", _surrogate(secret, attempt).alias("surrogate"))
        turn = F.row_number().over(Window.partitionBy("surrogate").orderBy("kind", "value"))
        taken = real if settled is None else real.union(settled.select("surrogate"))
        free = drawn.join(taken, "surrogate", "left_anti").withColumn("turn", turn).where("turn = 1")
        free = stage(free.select("kind", "value", "surrogate"), "surrogates")
        settled = free if settled is None else settled.union(free)
        waiting = stage(waiting.join(free, ["kind", "value"], "left_anti"), "entities")
        if waiting.isEmpty():
            return settled
        attempt += 1


def _may_hold_entities(text: Column) -> Column:
    """A quick look for characters and words without which no pattern matches."""
    sign = text.rlike("[0-9@]")
    for word in ("AKIA", "password"):
        sign = sign | text.contains(word)
    return sign | (F.size("male") + F.size("female") + F.size("person") > 0)


def _names(titles: str, first_is_sure: bool = True) -> Column:
    """Words of the names that follow one of ``titles`` in a text.

    Words after the first count only if the text does not also have them in
    small letters, as then they more likely begin a sentence. The same goes for
    the first after a title that also means something else, such as Dr for Drive.
    """
    text = F.col("doc.text")
    runs = F.regexp_extract_all(text, F.lit(rf"(?<!\w)(?:{titles})\.? ({LINKS}{NAME}(?: {LINKS}{NAME}){{0,4}})"), 1)
    words = F.transform(runs, lambda run: F.regexp_extract_all(run, F.lit(NAME), 0))

    def is_sure(word: Column, at: Column) -> Column:
        small = F.concat(F.lit(r"(?<!\p{L})"), F.lower(word), F.lit(r"(?!\p{L})"))
        is_title = F.rlike(word, F.lit(f"^(?:{NEUTRAL_TITLES})$"))
        return ~is_title & (((at == 0) & F.lit(first_is_sure)) | ~F.rlike(text, small))

    sure = F.transform(words, lambda name: F.filter(name, is_sure))
    signs = F.lit(False)
    for title in titles.split("|"):
        signs = signs | text.contains(title)
    return F.coalesce(F.when(signs, F.array_distinct(F.flatten(sure))), F.array().cast("array<string>"))


def _pattern() -> Column:
    """What to replace in a text: the general patterns and its own names, longer ones first."""
    names = F.reverse(F.array_sort(F.array_union(F.array_union("male", "female"), "person")))
    # A name may carry the s of a genitive.
    own = F.concat(F.lit(rf"{ANY}|(?<![\p{{L}}\w])(?:"), F.array_join(names, "|"), F.lit(r")(?=s?(?![\p{L}\w]))"))
    return F.when(F.size(names) > 0, own).otherwise(ANY)


def _kind(before: Column) -> Column:
    """What an entity is, from its own form and, for names, the title before it."""
    value = F.col("value")
    title = F.regexp_extract(before, TITLE, 1)
    kind = F.when(title.rlike(f"^({MALE_TITLES})$"), "male").when(title != "", "female")
    for name in ("email", "ip", "ip6", "account", "social", "phone", "card", "key"):
        kind = kind.when(value.rlike(f"^(?:{PATTERNS[name]})$"), name)
    # A name without its title, or after another word of the name.
    kind = kind.when(F.array_contains("male", value), "male").when(F.array_contains("female", value), "female")
    kind = kind.when(F.array_contains("person", value), "person")
    return kind.otherwise("password")


def _surrogate(secret: str, attempt: int) -> Column:
    """Another value of the same kind and format, drawn from a keyed hash."""
    value, kind = F.col("value"), F.col("kind")
    # Twice hashed with the key, so that the hash cannot be extended.
    seed = F.sha2(F.concat_ws("|", F.lit(secret), F.lit(attempt), kind, value), 256)
    digest = F.sha2(F.concat(F.lit(secret), seed), 256)
    long_digest = F.concat(*(F.sha2(F.concat(digest, F.lit(str(part))), 256) for part in range(4)))

    def draw(place: Column | int, below: int) -> Column:
        start = F.pmod(F.lit(place) * 4, F.lit(252)) + 1
        return F.pmod(F.conv(F.substring(long_digest, start, F.lit(4)), 16, 10).cast("int"), F.lit(below))

    def pick(choices: list[str], place: int) -> Column:
        return F.get(F.array(*map(F.lit, choices)), draw(place, len(choices)))

    def changed(letter: Column, place: Column) -> Column:
        other = letter
        # A hexadecimal key or address stays one.
        hexadecimal = ((kind == "key") & ~value.startswith("AKIA")) | ((kind == "ip6") & (letter != ":"))
        for first, size in (("0", 10), ("a", 26), ("A", 26), ("а", 32), ("А", 32)):
            last = chr(ord(first) + size - 1)
            letters = F.lit("".join(chr(ord(first) + i) for i in range(size)))
            other = F.when(
                letter.between(first, last), F.substring(letters, draw(place, size) + 1, F.lit(1))
            ).otherwise(other)
        return F.when(hexadecimal, F.substring(long_digest, place % 256 + 1, F.lit(1))).otherwise(other)

    characters = F.split(value, "")
    # Country codes, the first digit of a card and the prefix of an access key show the format and stay.
    prefix = F.regexp_extract(value, r"^(\+\d{1,3}|AKIA|\d(?=[\d -]{12,}$))", 1)
    begins = F.when(kind == "account", 4).otherwise(F.length(prefix))
    spelled = F.transform(
        characters, lambda letter, at: F.when(at < begins, letter).otherwise(changed(letter, at))
    )
    plain = F.array_join(spelled, "")
    # Mail goes to a domain that is reserved for examples and reaches nobody.
    mail = F.concat(F.substring_index(plain, "@", 1), F.lit("@mail"), draw(60, 1000).cast("string"), F.lit(".example.com"))
    address = F.concat_ws(".", *((draw(place, 254) + 1).cast("string") for place in range(4)))
    cyrillic = value.rlike(r"\p{IsCyrillic}")
    name = F.lit(None).cast("string")
    for gender in ("male", "female", "person"):
        for script, is_script, endings in (
            ("latin", ~cyrillic, LATIN_ENDINGS),
            ("cyrillic", cyrillic, CYRILLIC_ENDINGS),
        ):
            # Later attempts lengthen the name, so there are always enough of them.
            parts = [pick(NAMES[f"{gender} {script}"], 0), *(pick(endings, 1 + i) for i in range(attempt + 1))]
            name = F.when((kind == gender) & is_script, F.concat(*parts)).otherwise(name)
    return (
        F.when(kind.isin("male", "female", "person"), name)
        .when(kind == "email", mail)
        .when(kind == "ip", address)
        .when(kind == "account", _with_account_check(plain))
        .when((kind == "card") & F.call_function("luhn_check", F.regexp_replace(value, "[ -]", "")), _with_check_digit(plain))
        .otherwise(plain)
    )


def _with_check_digit(number: Column) -> Column:
    """The number with its last digit set so that the card check holds."""
    stem = F.substring(number, F.lit(1), F.length(number) - 1)
    digits = F.regexp_replace(stem, "[ -]", "")
    options = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda digit: digit.cast("string"))
    return F.concat(stem, F.get(F.filter(options, lambda digit: F.call_function("luhn_check", F.concat(digits, digit))), F.lit(0)))


def _with_account_check(number: Column) -> Column:
    """The account number with its two check digits set: read as a number, what they check leaves 1 when divided by 97."""
    country, rest = F.substring(number, 1, 2), F.substring(number, F.lit(5), F.length(number))
    checked = F.split(F.concat(F.regexp_replace(rest, " ", ""), country, F.lit("00")), "")

    def append(left: Column, sign: Column) -> Column:
        digits = F.conv(sign, 36, 10).cast("int")
        return F.pmod(left * F.when(digits > 9, 100).otherwise(10) + digits, F.lit(97))

    left = F.aggregate(F.filter(checked, lambda sign: sign != ""), F.lit(0), append)
    return F.concat(country, F.lpad((98 - left).cast("string"), 2, "0"), rest)
