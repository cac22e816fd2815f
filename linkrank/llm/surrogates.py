"""Replaces personal data in texts by keyed surrogates of the same kind and form.

Detected are e-mail and IP addresses, card, account, social security and phone
numbers, secrets, and names of people.  People are found by a form of address,
a known given or family name, an introduction ("my name is") or an e-mail
address that holds their name; their family names are then replaced wherever
they stand alone in the same document.  Numbers count as cards only if their
checksum is right, and hexadecimal digits as a secret only after a word like
"token".  A surrogate depends only on the secret
key and on what it stands for, so the same person or number gets the same one
in every document, however it is written; different ones never share one.
Everything here is Spark expressions.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.names import FAMILIES, KNOWN, NOT_FAMILIES, NOT_GIVEN
from linkrank.llm.text import free_name
from linkrank.queries.common import table
from linkrank.session import written_table

# Given names by gender and script that surrogates are drawn from.
GIVEN = {
    ("f", "latin"): "Anna Maria Sophie Laura Julia Emma Clara Elena Carmen Lucia Alice Camille Mary Linda Susan Karen Sarah Helen Ruth Jane",
    ("m", "latin"): "John James Robert Michael David Thomas Peter Paul Daniel Martin Felix Hans Karl Pierre Louis Carlos Miguel Pablo Mark George",
    ("n", "latin"): "Robin Alex Kim Noa Charlie Sam Jamie Quinn",
    ("f", "cyrillic"): "Анна Мария Ольга Елена Ирина Татьяна Наталья Вера",
    ("m", "cyrillic"): "Иван Пётр Сергей Дмитрий Андрей Николай Павел Олег",
    ("n", "cyrillic"): "Саша Женя Валя",
    ("f", "greek"): "Μαρία Ελένη Κατερίνα Σοφία Άννα Δήμητρα",
    ("m", "greek"): "Γιώργος Νίκος Κώστας Δημήτρης Παύλος Ανδρέας",
    ("n", "greek"): "Άρτεμις Χρυσοβαλάντης Ιώ",
    ("n", "han"): "伟 芳 敏 静 磊 洋 勇 艳 杰 娟 涛 明 超 霞 平 刚",
    ("n", "hangul"): "민준 서연 지훈 수빈 지원 현우 유진 은지",
    ("n", "arabic"): "نور صباح إحسان رضا جهاد وسام",
    ("n", "devanagari"): "किरण ज्योति शशि सुमन संतोष आनंद",
}
# Forms of address by gender.
TITLES = {"f": "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа Κυρία", "m": "Mr Herr Monsieur Señor Sr Господин Κύριος", "n": "Dr Prof"}
# Syllables that surrogate family names are made of.
SYLLABLES = {
    "latin": "ba den fel gar hol jan kes lin mor nau pel ros sten tol ver wil",
    "cyrillic": "ба вет гор дол жан зел кор лин мар нев пол рос сен тур",
    "greek": "βα γαρ δελ ζαν καλ λιν μαρ νικ παλ ροδ στεφ τολ",
    "han": "王 李 张 刘 陈 杨 赵 黄 周 吴 徐 孙 马 朱 胡 林",
    "hangul": "김 이 박 최 정 강 조 윤 장 임 한 오",
    "arabic": "با دن فل جر هل كس لن مر",
    "devanagari": "बा दे गो ला मे रा शा वी",
}
FAMILY_END = {"latin": "er", "cyrillic": "енко", "greek": "ίδης"}
#: Scripts whose names are short and start with the family name.
FAMILY_FIRST = ("han", "hangul")
LETTERS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя"}

_ANY = lambda names: "|".join(" ".join(names).split())


def _tree(words: list[str]) -> str:
    """A pattern for any of ``words`` that looks at each letter once, however many there are."""
    after: dict[str, list[str]] = {}
    for w in sorted(set(words)):
        after.setdefault(w[:1], []).append(w[1:])
    ends = after.pop("", None) is not None
    branches = "|".join(first + _tree(rest) for first, rest in after.items())
    return f"(?:{branches}){'?' if ends else ''}" if branches else ""


_GIVEN = {g: _tree(" ".join([KNOWN[g], *(v for (gender, _), v in GIVEN.items() if gender == g)]).split()) for g in "fmn"}
_ANY_GIVEN = _tree(" ".join([*KNOWN.values(), *GIVEN.values()]).split())
# A capitalised word, without the 's of a genitive.
_WORD = r"\p{Lu}(?:\p{L}+|(?=['’]\p{Lu}))(?:['’-]\p{L}{2,})*"
_INITIALS = r"\p{Lu}\.(?:[ -]?\p{Lu}\.)*"
# A name in a script without capital letters.
_PLAIN = r"\p{Lo}[\p{Lo}\p{M}]*"
_LINK = r"(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|bin|ibn|al|el|zu)(?!\p{L})"
_TITLE = rf"(?:{_ANY(TITLES.values())})\.?\s"
#: What follows a person's first name part: up to three more parts, and the family name.
_REST = rf"(?:(?: (?:{_INITIALS}|{_LINK}|{_WORD})){{0,3}} {_WORD}|\s{_WORD})"
#: What is said before a name.
_INTRODUCED = r"(?<=(?i:name is|name:|contact:|author:|attn:|patient:|signed by|sincerely,|regards,)\s)"
#: Two to four name parts before an e-mail address that holds the first or the last one.
_ADDRESSED = rf"(?<first>\p{{Lu}}\p{{L}}+)(?: {_WORD}){{0,2}} (?<last>\p{{Lu}}\p{{L}}+)(?=[ ,:<(]{{1,3}}[\w.+-]{{0,40}}(?i:\k<first>|\k<last>)[\w.+-]{{0,40}}@)"
_FAMILY = _tree(FAMILIES.split())
_NOT_GIVEN, _NOT_FAMILY = (rf"(?!{before}{_tree(names.split())}(?!\p{{L}}))" for before, names in (("", NOT_GIVEN), (r"\s", NOT_FAMILIES)))
_HEX = "[0-9a-fA-F]{1,4}"
#: What stands before hexadecimal digits that are a secret, and not a checksum or a version.
_CONTEXT = r"(?<=(?i:token|secret|key|passw(?:or)?d|auth|bearer|credential)s?[\"']?\s{0,2}[:=]{0,2}\s{0,2}[\"']?)"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<![\p{L}\p{N}_-])(?:AKIA[0-9A-Z]{16}|gh[oprsu]_[A-Za-z0-9]{20,}|sk-[A-Za-z0-9_-]{16,}|(?=[0-9a-fA-F]{32})CONTEXT[0-9a-fA-F]{32,128})(?![\p{L}\p{N}])",
    "ip": r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "ipv6": rf"(?<![\p{{L}}\p{{N}}:.])(?=[0-9a-fA-F:]*\d)(?:{_HEX}(?::{_HEX}){{7}}|(?:{_HEX}(?::{_HEX}){{0,6}})?::(?:(?:{_HEX}:){{0,5}}\d{{1,3}}(?:\.\d{{1,3}}){{3}}|{_HEX}(?::{_HEX}){{0,6}})?)(?![\p{{L}}\p{{N}}:])",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "card": r"(?<![\p{L}\p{N}.+-])(?:[2-6]\d{3}(?:(?: \d{4}){3}|(?:-\d{4}){3}|\d{9,15})|3[47]\d{2}[ -]\d{6}[ -]\d{5})(?![\p{L}\p{N}])",
    "social": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "phone": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,12}|\(\d{3,5}\) ?\d{3,4}[ .-]?\d{3,4}|\d{3}[ .-]\d{3}[ .-]\d{4}|(?<![.,-])0\d{2,4}[ /-](?:\d{6,8}|\d{3,4}[ -]\d{3,4}))(?!\d)",
    "name": rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{_TITLE}(?:{_WORD}{_REST}?|{_INITIALS}{_REST}|{_PLAIN}(?: {_PLAIN})?)|{_ANY_GIVEN}(?:-{_WORD})?(?!\p{{L}}){_NOT_FAMILY}{_REST}"
    rf"|{_INTRODUCED}{_WORD}{_REST}|{_FAMILY}(?: {_WORD}){{1,2}}|{_NOT_GIVEN}{_WORD}(?: {_WORD})? {_FAMILY}(?!\p{{L}})|{_ADDRESSED})",
}
# Looked for only where a word or number starts, which spares most positions of a text.
ENTITY = rf"(?<![\p{{L}}\p{{N}}])(?=[\p{{L}}\p{{N}}+(._%:-])(?:{'|'.join(PATTERNS.values())})".replace("CONTEXT", _CONTEXT)

#: A literal U+0001 in a text becomes U+0001 U+0002 while entities are marked with U+0001 U+0003.
_ESCAPED, _MARK = "\u0001\u0002", "\u0001\u0003"
#: Tries at a free surrogate before the space of a kind counts as exhausted.
TRIES = 100


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, in which the value stands once, however often it is used; this keeps plans small."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _kind(match: Column) -> Column:
    """Which of PATTERNS the match belongs to; the first that covers all of it."""
    out = F.lit("name")
    for kind, pattern in reversed([x for x in PATTERNS.items() if x[0] != "name"]):
        out = F.when(match.rlike(f"^(?:{pattern.replace('CONTEXT', '')})$"), F.lit(kind)).otherwise(out)
    return out


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, r"\D", "")


def _script(word: Column) -> Column:
    out = F.lit("latin")
    for script in SYLLABLES:
        out = F.when(word.rlike(rf"^\p{{Is{script.capitalize()}}}"), script).otherwise(out)
    return out


def _gender(match: Column, given: Column) -> Column:
    """By the form of address, or else by the given name."""
    out = F.lit("n")
    for g in "mf":
        out = F.when(given.rlike(rf"^{_GIVEN[g]}(?!\p{{L}})"), g).otherwise(out)
    for g in "mf":
        out = F.when(match.rlike(rf"^(?:{_ANY([TITLES[g]])})\.?\s"), g).otherwise(out)
    return out


def _name_parts(match: Column) -> Column:
    return F.split(F.regexp_replace(match, rf"^{_TITLE}", ""), r"\s+")


def _name_item(match: Column, part: Column, at: Column, size: Column) -> Column:
    """``kind`` and ``value`` of a part of a name; null for initials and words like ``van``."""
    def item(script: Column) -> Column:
        given = F.when(script.isin(*FAMILY_FIRST), at > 0).otherwise((at < size - 1) & ((at == 0) | part.rlike(f"^{_ANY_GIVEN}$")))
        kind = F.when(given, F.concat(F.lit("given "), _gender(match, part), F.lit(" "), script)).otherwise(F.concat(F.lit("family "), script))
        return F.struct(kind.alias("kind"), part.alias("value"))

    return F.when(~part.rlike(rf"^\p{{Ll}}|\.$"), _bound(_script(part), item))


def _ipv6(c: Column) -> Column:
    """An IPv6 address with all eight groups, without leading zeros."""
    groups = lambda side: F.filter(F.split(side, ":"), lambda g: g != "")
    left, right = groups(F.substring_index(c, "::", 1)), groups(F.when(c.contains("::"), F.substring_index(c, "::", -1)).otherwise(""))
    zeros = F.array_repeat(F.lit("0"), F.greatest(F.lit(0), 8 - F.size(left) - F.size(right)))
    return F.lower(F.array_join(F.transform(F.concat(left, zeros, right), lambda g: F.regexp_replace(g, "^0+(?=.)", "")), ":"))


def _items(match: Column) -> Column:
    """What a match stands for: ``kind`` and ``value``, written the same way wherever it occurs.

    A name has an item for every given and family name in it, so that a
    person keeps the family name where only that is used.  Numbers that look
    like those of cards but have a wrong checksum stand for nothing.
    """
    parts = _name_parts(match)
    names = F.filter(F.transform(parts, lambda p, i: _name_item(match, p, i, F.size(parts))), lambda x: x.isNotNull())

    def items(kind: Column) -> Column:
        value = (
            F.when(kind.isin("card", "social"), _digits(match))
            .when(kind == "phone", F.regexp_replace(match, r"[^\d+]", ""))
            .when(kind == "account", F.regexp_replace(match, " ", ""))
            .when(kind == "email", F.lower(match))
            .when(kind == "ipv6", _ipv6(match))
            .otherwise(match)
        )
        one = F.array(F.struct(kind.alias("kind"), value.alias("value")))
        return F.when(kind == "name", names).otherwise(F.filter(one, lambda x: (x["kind"] != "card") | (_luhn(x["value"]) == 0)))

    return _bound(_kind(match), items)


def _luhn(digits: Column) -> Column:
    """The checksum of a card number, 0 if it is valid."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda s, d: s + F.coalesce(d, F.lit(0))) % 10


def _surrogate(kind: Column, value: Column, attempt: Column, drawn: Column) -> Column:
    """A value of the same kind and form, drawn by a keyed hash: ``drawn``, 128 hexadecimal digits."""
    number = lambda i: F.conv(F.substr(drawn, i * 3 % 120 + 1, F.lit(6)), 16, 10).cast("int")

    def other(c: Column, i: Column) -> Column:
        pick = lambda alphabet: F.substr(F.lit(alphabet), number(i) % len(alphabet) + 1, F.lit(1))
        out = F.when(c.rlike("[0-9]"), pick("0123456789")).when(c.rlike(r"\p{IsCyrillic}"), pick(LETTERS["cyrillic"])).when(c.rlike(r"\p{L}"), pick(LETTERS["latin"])).otherwise(c)
        return F.when(c.rlike(r"\p{Lu}"), F.upper(out)).otherwise(out)

    redrawn = lambda text, kept=0: F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(i < kept, c).otherwise(other(c, i))), "")
    secret = F.regexp_extract(value, "^(AKIA|gh[oprsu]_|sk-)", 1)
    hexadecimal = F.array_join(F.transform(F.split(value, ""), lambda c, i: F.substr(F.lit("0123456789abcdef"), number(i) % 16 + 1, F.lit(1))), "")
    front = redrawn(F.substr(value, F.lit(1), F.length(value) - 1), 1)
    hexadecimal = F.when(value.rlike("[A-F]"), F.upper(hexadecimal)).otherwise(hexadecimal)
    out = (
        F.when(kind == "email", F.concat(redrawn(F.substring_index(value, "@", 1)), F.lit("@mail"), number(F.lit(37)) % 1000, F.lit(".example.org")))
        .when(kind == "ip", F.array_join(F.transform(F.split(value, r"\."), lambda _, i: (number(i) % 254 + 1).cast("string")), "."))
        .when(kind == "ipv6", F.concat(F.lit("2001:db8"), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(6)), lambda i: F.concat(F.lit(":"), F.lower(F.hex(number(i) % 65535 + 1)))), "")))
        .when(kind == "card", F.concat(front, F.pmod(_luhn(value) - _luhn(F.concat(front, F.lit("0"))), F.lit(10)).cast("string")))
        .when(kind == "account", redrawn(value, 2))
        .when(kind == "phone", redrawn(value, 2))
        .when((kind == "secret") & (secret == ""), hexadecimal)
        .when(kind == "secret", F.concat(secret, redrawn(F.substr(value, F.length(secret) + 1))))
        .otherwise(redrawn(value))
    )
    script = F.substring_index(kind, " ", -1)
    given, family = kind.startswith("given "), kind.startswith("family ")
    of = lambda texts: F.element_at(F.create_map(*(F.lit(x) for pair in texts.items() for x in pair)), F.when(given | family, kind))
    # Scripts without names by gender have the same ones for all.
    names = {f"given {g} {to}": GIVEN.get((g, to)) or GIVEN["n", to] for g in "fmn" for to in SYLLABLES}
    pool = F.split(of(names | {f"family {to}": x for to, x in SYLLABLES.items()}), " ")
    # Later tries take more syllables or names, so that there are always enough.
    more = F.when(family & ~script.isin(*FAMILY_FIRST), 2).otherwise(0)
    built = _bound(pool, lambda pool: F.transform(F.sequence(F.lit(0), attempt + more), lambda i: F.element_at(pool, number(i) % F.size(pool) + 1)))
    ending = F.coalesce(of({f"family {to}": x for to, x in FAMILY_END.items()}), F.lit(""))
    out = F.when(family, F.concat(F.initcap(F.array_join(built, "")), ending)).when(given & script.isin(*FAMILY_END), F.array_join(built, "-")).when(given, F.array_join(built, "")).otherwise(out)
    return out


def drawn_surrogates(items: DataFrame, key: str, attempt: int) -> DataFrame:
    """``kind, surrogate, attempt, value`` for every ``kind, value``, at the given attempt.

    The key comes as a table of its own: a literal could be read in the query's plan and in event logs.
    """
    secret = items.sparkSession.createDataFrame([(key,)], "key string").scalar()
    drawn = items.select("kind", "value", F.sha2(F.concat_ws("\u0001", secret, "kind", "value", F.lit(str(attempt)), secret), 512).alias("drawn"))
    return drawn.select("kind", _surrogate(F.col("kind"), F.col("value"), F.lit(attempt), F.col("drawn")).alias("surrogate"), F.lit(attempt).alias("attempt"), "value")


def distinct_surrogates(items: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``surrogate`` for distinct items; no two of a kind share a surrogate.

    A surrogate that is taken, or that is itself a value found in the texts,
    is drawn again.  Who keeps a contested one depends on the value alone.
    """
    values = written_table(items.select("kind", "value").distinct(), "entities")
    real = values.select("kind", F.col("value").alias("surrogate"), F.lit(-1).alias("attempt"), F.lit(None).cast("string").alias("value"))
    settled, todo = None, values
    for n in range(TRIES):
        tried = drawn_surrogates(todo, key, n)
        taken = tried.unionByName(real) if settled is None else tried.unionByName(real).unionByName(settled)
        # Earlier tries and real values come first; among equals the smallest value wins.
        first = taken.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("owner"))
        judged = written_table(tried.join(first, ["kind", "surrogate"]).withColumn("free", (F.col("owner.attempt") == n) & (F.col("owner.value") == F.col("value"))).drop("owner"), "surrogates")
        won = judged.where("free").drop("free")
        settled = won if settled is None else settled.unionByName(won)
        todo = judged.where("not free").select("kind", "value")
        if todo.isEmpty():
            return settled.select("kind", "value", "surrogate")
    raise ValueError(f"no free surrogates left after {TRIES} tries")


def _written(match: Column, found: Column) -> Column:
    """The surrogate text of a match: the new values in the form of the old ones."""
    surrogate = lambda x: F.element_at(found, F.concat_ws("\u0001", x["kind"], x["value"]))

    def laid_over(only: Column, plain: Column) -> Column:
        """``only`` with the separators of the match, which ``plain`` does not match."""
        start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
        step = lambda s, c: F.when(F.regexp_like(c, plain), F.struct(F.concat(s["text"], F.substr(only, s["at"], F.lit(1))).alias("text"), (s["at"] + 1).alias("at"))).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["at"].alias("at")))
        return F.aggregate(F.split(match, ""), start, step)["text"]

    def name(parts: Column) -> Column:
        part = lambda p, i: _name_item(match, p, i, F.size(parts))
        # Initials become that of the new family name, so that they tell nothing.
        initials = lambda p: F.regexp_replace(p, r"\p{Lu}", F.substr(surrogate(part(F.element_at(parts, -1), F.size(parts) - 1)), F.lit(1), F.lit(1)))
        new = F.transform(parts, lambda p, i: F.when(p.rlike(r"\.$"), initials(p)).when(p.rlike(r"^\p{Ll}"), p).otherwise(surrogate(part(p, i))))
        return F.concat(F.regexp_extract(match, rf"^({_TITLE})?", 0), F.array_join(new, " "))

    def written(first: Column) -> Column:
        kind, only = first["kind"], surrogate(first)
        plain = F.when(kind == "phone", r"[\d+]").when(kind == "account", "[^ ]").otherwise(r"\d")
        spaced = kind.isin("card", "social", "phone", "account")
        return F.when(kind.isNull(), match).when(spaced, laid_over(only, plain)).when(kind.rlike("^(given|family)"), _bound(_name_parts(match), name)).otherwise(only)

    return _bound(F.get(_items(match), F.lit(0)), written)


def _without_family_names(text: Column, found: Column) -> Column:
    """``text`` with surrogates for words that are family names among the document's own ``found`` entities."""
    words = F.split(F.regexp_replace(text, rf"(?<![\p{{L}}\p{{N}}]){_WORD}(?![\p{{L}}\p{{N}}])", f"{_MARK}$0{_MARK}"), _MARK)
    new = lambda w: F.coalesce(F.element_at(found, F.concat(F.lit("family "), _script(w), F.lit("\u0001"), w)), w)
    named = F.exists(F.map_keys(found), lambda k: k.startswith("family "))
    return F.when(named, F.array_join(F.transform(words, lambda w, i: F.when(i % 2 == 1, new(w)).otherwise(w)), "")).otherwise(text)


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col``; all other columns, and texts without personal data, stay as they are.

    Null and empty texts come back unchanged, repeated rows repeated.  Only
    documents that may hold personal data are shuffled.  Each text is judged by
    itself, also where ids are equal or null.  The key must not be empty.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    text, ident = F.col(f"`{text_col}`"), F.col(f"`{id_col}`")
    holds = F.coalesce(text.rlike(ENTITY), F.lit(False))
    # A row is known by its id and text: equal rows have equal entities.
    row = [ident.alias("doc_id"), F.xxhash64(text).alias("hash")]
    matches = docs.where(holds).select(*row, F.explode(F.array_distinct(F.regexp_extract_all(F.replace(text, F.lit("\u0001"), F.lit(_ESCAPED)), F.lit(ENTITY), F.lit(0)))).alias("match"))
    found = written_table(matches.select("doc_id", "hash", F.explode(_items(F.col("match"))).alias("item")).select("doc_id", "hash", "item.*").distinct(), "found")
    new = distinct_surrogates(found, key)
    entry = F.struct(F.concat_ws("\u0001", "kind", "value"), "surrogate")
    own, of, at = free_name(docs, "surrogates"), free_name(docs, "found_in"), free_name(docs, "found_hash")
    by_row = found.join(new, ["kind", "value"]).groupBy("doc_id", "hash").agg(F.map_from_entries(F.collect_list(entry)).alias(own)).select(F.col("doc_id").alias(of), F.col("hash").alias(at), own)
    parts = F.split(F.regexp_replace(F.replace(text, F.lit("\u0001"), F.lit(_ESCAPED)), ENTITY, f"{_MARK}$0{_MARK}"), _MARK)
    whole = F.array_join(F.transform(parts, lambda p, i: F.when(i % 2 == 1, _written(p, F.col(own))).otherwise(_without_family_names(p, F.col(own)))), "")
    # Texts whose matches all stand for nothing have no surrogates and stay as they are.
    changed = docs.where(holds).join(by_row, ident.eqNullSafe(F.col(of)) & (F.xxhash64(text) == F.col(at)), "left")
    whole = F.when(F.col(own).isNull(), text).otherwise(F.replace(whole, F.lit(_ESCAPED), F.lit("\u0001")))
    names = [whole.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    return docs.where(~holds).unionByName(changed.select(*names))


def surrogate_key() -> str:
    """The secret that surrogates are drawn with, from the environment variable SURROGATE_KEY.

    Where that is not set, a new random one: nobody can then work out a
    surrogate's origin, and another run draws other surrogates.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Id and text of every document, with surrogates for personal data."""
    return replace_personal_data(table(spark, folder, "documents").select("doc_id", "text"), surrogate_key())
