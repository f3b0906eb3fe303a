"""Replaces personal data and secrets by surrogates of the same kind.

Detected: e-mail addresses, IPv4 and IPv6 addresses, payment card numbers (known
first digit and valid check digit), bank accounts (IBANs with valid check digits),
US social security numbers, phone numbers, passwords and secret tokens after a word
such as ``token =``, and persons named after a title such as Mrs or Herr. Wherever
else a text has a word of such a name, it gets the same surrogate there.

A surrogate depends on the secret key and the entity alone, so one entity has
one surrogate in all documents, and nobody without the key can compute it. It
keeps the format: digits stay digits, letters keep case and script, separators
stay, cards and bank accounts keep valid check digits, addresses stay valid, and persons get a
name of the same gender and script. Where short surrogates run out, longer ones follow.

Two entities never share a surrogate, and no surrogate is a detected entity of
the corpus: colliding entities draw again until all differ.

Defined cases: a null text stays null; texts without entities are unchanged;
repeated rows get equal results; other columns are returned unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.llm.rows import pack, unpack
from dayledger.llm.scratch import written

#: A mention is a cue, which stays, and the entity after it, which is replaced.
TITLE = r"(?:Mrs|Mr|Ms|Frau|Herr|Mme|Señora|Señor|г-жа|г-н)\.? "
WOMAN = "^(?:Mrs|Ms|Frau|Mme|Señora|г-жа)"
#: A word of a name, such as Anna-Maria, McDonald, O'Brien or J., and particles before it.
NAME_WORD = r"(?:(?:von|van|der|den|de|del|la|di|da|du|le|zu) ){0,3}(?:\p{Lu}\.|\p{Lu}(?:[\p{L}\p{M}]++|['’-](?=\p{Lu}))++)"
NAME = rf"{NAME_WORD}(?: (?!{TITLE}){NAME_WORD}){{0,4}}"
#: Ends before a value that isn't only a drawn line.
ASSIGNED = r"[\"']?\s{0,2}[=:]\s{0,2}[\"']?(?=[_/+=.-]*+[^\s_/+=.\"'-])"
#: On the same line, since what follows a heading is no password.
PASSWORD_CUE = rf"(?i:password|passwd|passphrase|pwd)(?![\"'\s=:]{{0,6}}\n){ASSIGNED}"
#: All up to the closing quote, or one word without the punctuation after it.
PASSWORD = r"(?:(?<=[\"'])[^\"'\n]{4,100}(?=[\"'])|[^\s\"'<>,;]{3,}[^\s\"'<>,;.:!?)\]}])"
TOKEN_CUE = rf"(?i:token|secret|password|api[_-]?key){ASSIGNED}"
#: Shorter tokens hold a digit, which tells them from words; longer ones may have parts.
TOKEN = r"(?:[\p{Alnum}_/+-]{16,}(?:\.[\p{Alnum}_/+-]{16,}+)*+={0,2}|(?=[\p{Alpha}_/+-]*\d)[\p{Alnum}_/+-]{8,})"
SECRET_CUE = rf"(?:{PASSWORD_CUE}|{TOKEN_CUE})"
#: A domain has 127 parts at most.
EMAIL = r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]++@(?:[\p{L}\p{M}\p{N}-]+\.){1,126}[\p{L}\p{M}]{2,}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
IPV4 = rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)"
CARD = r"[2-6](?:[ -]?\d){12,18}"
#: Groups of an account number whose check digits are wrong are no phone numbers.
ACCOUNT_BEFORE = r"(?<![A-Z]{2}\d\d(?: [A-Z\d]{4}){1,7} )"
#: With a country code in any grouping; without one as 3-3-4 digits or after an area code with 0.
PHONE = (
    rf"(?<![\d\p{{L}}])(?:\+\d(?:[ .()/-]{{0,2}}(?!{IPV4})\d){{7,14}}"
    r"|(?:\(\d{2,4}\)|\d{3})[ .-]\d{3}[ .-]\d{4}"
    rf"|(?=\(?0){ACCOUNT_BEFORE}\(?0\d{{2,4}}\)?[ /-]\d{{3,4}}[ -]?\d{{3,4}})(?!\d)"
)
IPV6 = (
    r"(?<![\p{L}\d:.])(?:(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}"
    r"|(?=[\da-fA-F:]*\d)[\da-fA-F]{1,4}(?::[\da-fA-F]{1,4}){0,5}::(?:[\da-fA-F]{1,4}(?::[\da-fA-F]{1,4}){0,5})?)(?![\p{L}\d:])"
)
SSN = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])"
IBAN = r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\d])"
#: Entities that their form alone tells; numbers are looked for in the text between them.
NAMED = rf"\b{TITLE}{NAME}|(?<![\p{{L}}\p{{N}}])(?:{PASSWORD_CUE}{PASSWORD}|{TOKEN_CUE}{TOKEN})|{EMAIL}|{IPV4}|{IPV6}"
CUE = rf"^(?:{TITLE}|{SECRET_CUE})"
#: Digits that may hold a card and other numbers beside it; a plus sign starts a phone number.
DIGIT_RUN = r"(?<![\d+-])\d(?:[ -]?\d){12,}+"
#: The usual way to write cards, by which most are found at once.
USUAL_CARD = r"(?<![\d-])(?:[2-6]\d{3}(?:[ -]\d{4}){3}|[2-6]\d{15})(?!\d)"
#: How else cards are written, likeliest first; the last takes any grouping, but only a whole run.
CARD_SHAPES = [
    r"(?<![\d-])(?=([2-6]\d{3}(?:[ -]\d{4}){3})(?!\d))",
    r"(?<![\d-])(?=([2-6]\d{3}[ -]\d{6}[ -]\d{4,5})(?!\d))",
    r"(?<![\d-])(?=([2-6]\d{12,18})(?!\d))",
    r"(?<![\d-])(?=([2-6]\d{3}(?:[ -]\d{4}){3}[ -]\d{1,3})(?!\d))",
    rf"(?m)^({CARD})$",
]
#: A word that may be part of a name found elsewhere in the text.
CAPITALISED = r"(?<![\p{L}\p{M}\p{N}])\p{Lu}(?:[\p{L}\p{M}]++|['’-](?=\p{Lu}))++"
#: Set around entities while a text is cut; a text's own ones are written otherwise meanwhile.
CUT = "\ufdd0"
OWN_CUTS = [("\ufdd1", "\ufdd1\ufdd3"), (CUT, "\ufdd1\ufdd2")]

#: Signs in a password that are part of it like letters.
SYMBOL = r"[^\p{L}\p{M}\p{N}\s_/+=.-]"
#: Characters of each script and case, which replace one another.
ALPHABETS = [
    ("[0-9]", "0123456789"),
    ("[a-z]", "abcdefghijklmnopqrstuvwxyz"),
    ("[A-Z]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("[а-яё]", "абвгдежзийклмнопрстуфхцчшщъыьэюя"),
    ("[А-ЯЁ]", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ"),
    (r"\p{Lu}", "ÄÉÑÖÜ"),
    (r"\p{Ll}", "äéñöü"),
    (r"\p{IsHan}", "安北成大东方光海和江金林明南平青山水天文西新星云"),
    (r"\p{IsArabic}", "ابتثجحدرزسشصطعفقكلمنهوي"),
    (r"\p{IsHebrew}", "אבגדהוזחטיכלמנסעפצקרשת"),
    (r"\p{IsDevanagari}", "कखगघचछजझटठडढतथदधनपफबभमयरलवशसह"),
    (r"\p{N}", "0123456789"),
    (r"[\p{L}\p{M}]", "abcdefghijklmnopqrstuvwxyz"),
]
#: Syllables of invented names by script, and the ending that marks the gender of each name.
SYLLABLES = {"latin": "balodimerukanovitesopilaruzemigo", "cyrillic": "балодимерукановитесопиларуземиго"}
ENDINGS = {("latin", "woman"): "na", ("latin", "man"): "n", ("cyrillic", "woman"): "на", ("cyrillic", "man"): "н"}


def _luhn_sum(digits: Column) -> Column:
    """Sum of the payment card check over a string of digits."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(c == "", 0)
        .when(i % 2 == 0, c.cast("int"))
        .otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b)


def _iban_rest(iban: Column) -> Column:
    """Remainder of the bank account check, which is 1 for valid numbers."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    chars = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")

    def add(rest: Column, c: Column) -> Column:
        letter = (rest * 100 + F.ascii(c) - 55) % 97
        return F.when(c == "", rest).when(c.rlike("[0-9]"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise(letter)

    return F.aggregate(chars, F.lit(0), add)


def _only_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def entity_kind(mention: Column) -> Column:
    """What a mention names."""
    return (
        F.when(mention.rlike(f"^{TITLE}"), F.when(mention.rlike(WOMAN), "woman").otherwise("man"))
        .when(mention.rlike(f"^{SECRET_CUE}"), "secret")
        .when(mention.contains("@"), "email")
        .when(mention.rlike(f"^{IPV4}$"), "ipv4")
        .when(mention.rlike(f"^{IPV6}$"), "ipv6")
        .when(mention.rlike("^[A-Z]{2}"), "iban")
        .when(mention.rlike(f"^{SSN}$"), "ssn")
        .when(mention.rlike(f"^{CARD}$"), "card")
        .otherwise("phone")
    )


def invented_name(word: Column, gender: str, key: str, attempt: Column) -> Column:
    """The surrogate of one word of a person's name."""
    own = F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), word), 256)

    def name(script: str) -> Column:
        syllables = F.transform(
            F.sequence(F.lit(0), F.greatest(attempt - 1, F.lit(0)) + 3),
            lambda i: F.substring(
                F.lit(SYLLABLES[script]), F.conv(F.substring(own, i % 32 * 2 + 1, F.lit(2)), 16, 10).cast("int") % 16 * 2 + 1, F.lit(2)
            ),
        )
        return F.initcap(F.concat(F.array_join(syllables, ""), F.lit(ENDINGS[script, gender])))

    return F.when(word.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin"))


def surrogate(kind: Column, entity: Column, key: str, attempt: Column) -> Column:
    """The replacement of an entity that the secret key and the attempt select."""
    draw = F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), entity), 512)
    # As a lambda's argument the draw is made once, not again for every character.
    return F.get(F.transform(F.array(draw), lambda made: _replacement(kind, entity, key, attempt, made)), F.lit(0))


def _replacement(kind: Column, entity: Column, key: str, attempt: Column, draw: Column) -> Column:
    longer = F.greatest(attempt - 1, F.lit(0))

    def number(i: Column) -> Column:
        return F.conv(F.substring(draw, (i % 63) * 2 + 1, F.lit(3)), 16, 10).cast("int")

    def redrawn(text: Column) -> Column:
        def char(c: Column, i: Column) -> Column:
            out = F.when(c == "", "")
            for pattern, letters in ALPHABETS:
                out = out.when(c.rlike(pattern), F.substring(F.lit(letters), number(i) % len(letters) + 1, F.lit(1)))
            return out.otherwise(c)

        return F.array_join(F.transform(F.split(text, ""), char), "")

    def person(gender: str) -> Column:
        return F.array_join(F.transform(F.split(entity, " "), lambda w: invented_name(w, gender, key, attempt)), " ")

    card = F.concat(F.substring(entity, 1, 1), redrawn(_middle(entity)))
    check = (10 - _luhn_sum(F.concat(_only_digits(card), F.lit("0"))) % 10) % 10
    country = F.regexp_extract(entity, r"^\+\d{1,3}(?=\D)", 0)
    # Letters beyond f become hexadecimal digits again; a whole new address follows where short ones run out.
    beyond = "ghijklmnopqrstuvwxyz"
    hexadecimal = F.translate(redrawn(entity), beyond + beyond.upper(), ("abcdef" * 4)[:20] + ("ABCDEF" * 4)[:20])
    whole = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.substring(draw, i * 4 + 1, F.lit(4))), ":")
    account = F.concat(F.substring(entity, 1, 2), F.lit("00"), redrawn(F.substr(entity, F.lit(5))))
    checked = F.concat(F.substring(entity, 1, 2), F.lpad((98 - _iban_rest(account)).cast("string"), 2, "0"), F.substr(account, F.lit(5)))
    octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (number(i * 2) % 254 + 1).cast("string"))
    return (
        F.when(kind == "woman", person("woman"))
        .when(kind == "man", person("man"))
        .when(kind == "email", F.concat(redrawn(F.concat(F.repeat(F.lit("x"), longer), F.regexp_replace(entity, r"\.[\p{L}\p{M}]+$", ""))), F.lit(".example")))
        .when(kind == "ipv4", F.array_join(octets, "."))
        .when(kind == "ipv6", F.when(longer > 0, whole).otherwise(hexadecimal))
        .when(kind == "iban", checked)
        .when(kind == "ssn", F.concat((number(F.lit(60)) % 5 + 1).cast("string"), F.translate(redrawn(F.substr(entity, F.lit(2))), "0", "7")))
        .when(kind == "card", F.concat(card, check.cast("string")))
        .when(kind == "phone", F.concat(country, redrawn(F.concat(F.substr(entity, F.length(country) + 1), F.repeat(F.lit("0"), longer)))))
        .when((kind == "secret") & entity.rlike("^(?=.*[a-f])[0-9a-f]{16,128}$"), F.substr(draw, F.lit(1), F.length(entity) + longer))
        .when(kind == "secret", redrawn(F.concat(F.regexp_replace(entity, SYMBOL, "x"), F.repeat(F.lit("x"), longer))))
    )


def _middle(text: Column) -> Column:
    return F.substr(text, F.lit(2), F.length(text) - 2)


def _cut(text: Column, pattern: str | Column) -> Column:
    """The text in pieces: those at odd places match the pattern, the others lie between them."""
    return F.split(_marked(text, pattern), CUT, -1)


def _marked(text: Column, pattern: str | Column) -> Column:
    return F.regexp_replace(text, F.lit(pattern), F.lit(f"{CUT}$0{CUT}"))


def _joined(pieces: Column, match: Callable[[Column], Column], between: Callable[[Column], Column] = lambda piece: piece) -> Column:
    """One text again, after a change to the pieces that match and to those between them."""
    return F.array_join(F.transform(pieces, lambda p, i: F.when(i % 2 == 1, match(p)).otherwise(between(p))), "")


def _framed(entity: Column) -> Column:
    return F.concat(F.lit(CUT), entity, F.lit(CUT))


def _cards_marked(run: Column) -> Column:
    """Only the check digit tells where a card ends and the next number starts.

    Cards in the usual form are marked first. In what is left, all that could be a
    card is tried, and those with a valid check digit are looked up by name.
    """

    def valid(card: Column) -> Column:
        return _luhn_sum(_only_digits(card)) % 10 == 0

    def others(rest: Column) -> Column:
        shaped = F.concat(*[F.regexp_extract_all(rest, F.lit(shape), F.lit(1)) for shape in CARD_SHAPES])
        cards = F.array_join(F.concat(F.filter(F.array_distinct(shaped), valid), F.array(F.lit("(?!)"))), "|")
        found = _marked(rest, F.concat(F.lit(r"(?<![\d-])(?:"), cards, F.lit(r")(?!\d)")))
        return F.when(rest.rlike(DIGIT_RUN), found).otherwise(rest)

    usual = _joined(_cut(run, USUAL_CARD), lambda card: F.when(valid(card), _framed(card)).otherwise(card))
    return _joined(F.split(usual, CUT, -1), _framed, others)


def _mentions_cut(text: Column) -> Column:
    """A text in pieces, with its mentions at odd places."""

    def cut_further(pieces: Column, cut: Callable[[Column], Column]) -> Column:
        # A cut piece has an odd number of parts, so mentions stay at odd places.
        return F.flatten(F.transform(pieces, lambda p, i: F.when(i % 2 == 1, F.array(p)).otherwise(cut(p))))

    def accounts_and_cards(piece: Column) -> Column:
        numbers = _cut(piece, f"{IBAN}|{DIGIT_RUN}")
        checked = _joined(numbers, lambda n: F.when(n.rlike("^[A-Z]") & (_iban_rest(n) == 1), _framed(n)).otherwise(_cards_marked(n)))
        return F.split(checked, CUT, -1)

    for own, other in OWN_CUTS:
        text = F.replace(text, F.lit(own), F.lit(other))
    pieces = cut_further(_cut(text, NAMED), accounts_and_cards)
    return cut_further(pieces, lambda piece: _cut(piece, f"{SSN}|{PHONE}"))


def _entity(mention: Column) -> Column:
    return F.regexp_replace(mention, CUE, "")


def _mentions(pieces: str) -> Column:
    return F.filter(pieces, lambda _, i: i % 2 == 1)


def redrawn_entities(cut: DataFrame, key: str) -> DataFrame:
    """``kind, entity, attempt`` of every entity in ``pieces`` whose first surrogate was taken."""
    mentions = cut.select(F.explode(F.array_distinct(_mentions("pieces"))).alias("mention"))
    entities = written(
        mentions.select(entity_kind(F.col("mention")).alias("kind"), _entity(F.col("mention")).alias("entity"))
        .distinct(),
        "entities",
    )
    # An entity holds its own text before any surrogate does.
    held = entities.select("kind", "entity", F.lit(-1).alias("attempt"), F.col("entity").alias("surrogate"))
    turn = Window.partitionBy("surrogate").orderBy("attempt", "entity", "kind")
    now = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = now.withColumn("surrogate", surrogate(F.col("kind"), F.col("entity"), key, F.col("attempt")))
        ranked = drawn.unionByName(held).withColumn("turn", F.row_number().over(turn)).where("attempt >= 0")
        now = written(ranked.select("kind", "entity", (F.col("attempt") + (F.col("turn") > 1).cast("int")).alias("attempt"), "turn"), "draws")
        if now.where("turn > 1").isEmpty():
            return now.where("attempt > 0").drop("turn")
        now = now.drop("turn")


def replace_entities(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with surrogates in the text, plus ``n_entities``, the number of replaced mentions."""
    packed = pack(docs, id_col, text_col, ("n_entities",))
    cut = written(packed.withColumn("pieces", _mentions_cut(F.col("text"))).drop("text"), "mentions")
    redrawn = redrawn_entities(cut, key)
    attempts = F.create_map().cast("map<string,int>")
    found = cut
    if not redrawn.isEmpty():
        text_key = F.xxhash64("pieces")
        spots = cut.select("id", text_key.alias("text_key"), F.explode(F.array_distinct(_mentions("pieces"))).alias("mention")).select(
            "id", "text_key", F.concat_ws("|", entity_kind(F.col("mention")), _entity(F.col("mention"))).alias("name")
        )
        again = (
            spots.join(redrawn.select(F.concat_ws("|", "kind", "entity").alias("name"), "attempt"), "name")
            .groupBy("id", "text_key")
            .agg(F.map_from_entries(F.collect_set(F.struct("name", "attempt"))).alias("attempts"))
            .withColumnRenamed("id", "_id")
        )
        found = cut.join(again, cut["id"].eqNullSafe(again["_id"]) & (text_key == again["text_key"]), "left")
        attempts = F.coalesce(F.col("attempts"), attempts)

    def attempt_of(kind: Column, entity: Column) -> Column:
        return F.coalesce(F.try_element_at(attempts, F.concat_ws("|", kind, entity)), F.lit(0))

    def replaced(mention: Column) -> Column:
        kind, entity = entity_kind(mention), _entity(mention)
        return F.concat(F.regexp_extract(mention, CUE, 0), surrogate(kind, entity, key, attempt_of(kind, entity)))

    def name_words(mention: Column) -> Column:
        """Each word of a person's name with its surrogate."""
        kind, entity = entity_kind(mention), _entity(mention)
        words = F.regexp_extract_all(entity, F.lit(CAPITALISED), F.lit(0))

        def named(word: Column) -> Column:
            made = [invented_name(word, gender, key, attempt_of(kind, entity)) for gender in ("woman", "man")]
            return F.struct(word.alias("word"), F.when(kind == "woman", made[0]).otherwise(made[1]).alias("new"))

        return F.transform(words, named)

    def first_of_each(names: Column) -> Column:
        words = F.transform(names, lambda n: n["word"])
        return F.map_from_entries(F.filter(names, lambda n, i: F.array_position(words, n["word"]) == i + 1))

    persons = F.filter(_mentions("pieces"), lambda m: m.rlike(f"^{TITLE}"))
    found = found.withColumn("names", F.flatten(F.transform(persons, name_words))).withColumn("names", first_of_each(F.col("names")))

    # Pieces between mentions are cut once more, at words of the names.
    def pieces_of(piece: Column, i: Column) -> Column:
        plain = F.struct(piece.alias("text"), F.lit(0).alias("n"))

        def word(w: Column, j: Column) -> Column:
            new = F.when(j % 2 == 1, F.try_element_at("names", w))
            return F.struct(F.coalesce(new, w).alias("text"), new.isNotNull().cast("int").alias("n"))

        return (
            F.when(i % 2 == 1, F.array(F.struct(replaced(piece).alias("text"), F.lit(1).alias("n"))))
            .when(F.size("names") > 0, F.transform(_cut(piece, CAPITALISED), word))
            .otherwise(F.array(plain))
        )

    done = found.withColumn("done", F.flatten(F.transform("pieces", pieces_of)))
    text = F.array_join(F.transform("done", lambda d: d["text"]), "")
    for own, other in reversed(OWN_CUTS):
        text = F.replace(text, F.lit(other), F.lit(own))
    return done.select(
        *unpack(packed, docs.columns, text_col, text),
        F.coalesce(F.aggregate("done", F.lit(0), lambda n, d: n + d["n"]), F.lit(0)).alias("n_entities"),
    )
