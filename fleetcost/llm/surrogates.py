"""Replace personal data and secrets in texts by keyed surrogates of the same type.

Each entity gets a stand-in that depends on a secret key and on the entity alone: the same
person, number or address has the same stand-in everywhere, however it is written.
Stand-ins keep type and look: numbers keep their grouping and a valid check digit,
addresses their shape and top-level domain, names their gender, script and case.

Different entities must not end up the same.  All distinct entities of the corpus are
therefore given their stand-ins first, and those that share one, or whose stand-in is itself
an entity of the corpus, are given the next one until there are no more collisions.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.llm.shared import stored

#: Titles by gender, "" where they do not tell it.
_TITLES = {
    "f": "Mrs Ms Miss Madam Lady Dame Madame Mme Mademoiselle Mlle Frau Fräulein Señora Señorita Sra Srta Doña Dra Signora Signorina Senhora Госпожа",
    "m": "Mr Mister Sir Lord Monsieur Herr Señor Sr Don Signor Senhor Господин",
    "": "Mx Dr Doctor Doktor Docteur Dottore Prof Professor Professeur Profesor Rev Reverend Capt Captain Lt Lieutenant Sgt Sergeant Col Colonel Senator Judge Доктор Профессор"}
#: First names that are recognised without a title. Names that mostly mean something else, such as Virginia or Austin, are left out.
_FIRST_NAMES = {
    "f": """Mary Anna Maria Emma Julia Laura Sarah Linda Susan Karen Claire Sophie Camille Ingrid Petra Carmen Lucía Анна Мария Ольга Елена Татьяна
        Patricia Jennifer Elizabeth Barbara Jessica Margaret Lisa Nancy Betty Sandra Ashley Emily Kimberly Donna Michelle Carol Amanda Melissa Deborah
        Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Katherine Catherine Christine Samantha Debra Janet Rachel Carolyn
        Heather Diane Julie Joyce Kelly Christina Joan Evelyn Judith Hannah Jacqueline Martha Cheryl Megan Ann Anne Jean Alice Sara Janice Kathryn Teresa
        Gloria Doris Olivia Sophia Isabella Mia Abigail Amelia Charlotte Lauren Theresa Beverly Danielle Marilyn Natalie Diana Brittany Kayla Alexis Lori
        Jane Helen Ruth Lucy Ellen Fiona Louise Nora Eleanor Caroline Zoe Chloe Priya Fatima Aisha Mei Yuki
        Ursula Monika Sabine Claudia Birgit Heike Katrin Anja Greta Lena Johanna Hannelore Gisela Renate Marie Nathalie Isabelle Sylvie Monique Françoise
        Élodie Céline Amélie Margaux María Isabel Ana Pilar Dolores Cristina Marta Elena Beatriz Rocío Sofía Giulia Chiara Francesca Valentina Paola
        Наталья Светлана Ирина Екатерина Людмила Юлия Анастасия Дарья Галина Надежда""",
    "m": """John James Robert Michael David Thomas Peter Paul Daniel Mark Pierre Hans Jürgen Klaus Carlos José Miguel Иван Сергей Андрей Дмитрий Алексей
        William Richard Joseph Charles Christopher Matthew Anthony Steven Andrew Kenneth Joshua Kevin Brian George Timothy Ronald Edward Jason Jeffrey Ryan
        Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Frank Patrick Raymond Jack Dennis Jerry Tyler
        Aaron Adam Nathan Henry Douglas Zachary Kyle Noah Ethan Jeremy Walter Christian Keith Roger Terry Sean Gerald Carl Harold Dylan Arthur Lawrence Jesse
        Bryan Billy Bruce Gabriel Joe Logan Alan Juan Albert Willie Elijah Wayne Randy Vincent Mason Roy Ralph Bobby Russell Philip Eugene Simon Oliver
        Harry Oscar Leo Liam Lucas Martin Luke Ian Neil Graham Hugh Tom Tim Jim Mike Steve Dave Bob Ben Sam Dan Greg Mohammed Muhammad Ahmed Ali Omar Raj Wei Hiroshi
        Wolfgang Günter Werner Helmut Jörg Stefan Andreas Matthias Uwe Bernd Dieter Heinz Karl Friedrich Johannes Lukas Felix Jacques François Philippe Michel
        Alain Nicolas Laurent Olivier Julien Antoine Étienne Luis Javier Antonio Manuel Francisco Pedro Pablo Alejandro Diego Fernando Jorge Rafael Marco Giuseppe
        Giovanni Luca Matteo Alessandro Francesco Александр Владимир Михаил Николай Павел Юрий Виктор Игорь Олег Борис"""}
_TITLE_GENDER, _GENDER = ({word.lower(): gender for gender, words in lists.items() for word in words.split()} for lists in (_TITLES, _FIRST_NAMES))
#: Words that can follow a title or first name without being a name; other mentions of them stay.
_NOT_CARRIED = set("""president chairman chairwoman speaker minister chancellor secretary director präsident präsidentin minister ministerin président présidente ministre presidente
    the an and or but if in on at to of by for from with as is was has had will would can not no he she it we they you his her its their our my your this that these those
    there then when where who what why how so all also after before der die das ein eine und oder er sie es wir ich ist war im am le la les un une et il elle je est
    el los las una que su lo si en de du и в на он она они это не но""".split())


def _one_of(words: set[str]) -> str:
    """A pattern for any of ``words`` that branches letter by letter."""
    tails: dict[str, set[str]] = {}
    for word in words:
        tails.setdefault(word[:1], set()).add(word[1:])
    return "(?:" + "|".join(c + (_one_of(tails[c]) if c else "") for c in sorted(tails, reverse=True)) + ")"


def _capitalised(words: dict[str, str]) -> str:
    # Most words are ruled out by their initial alone.
    return f"(?=[{''.join(sorted({w[0].upper() for w in words}))}])(?i:{_one_of(set(words))})"


_TITLE, _FIRST = _capitalised(_TITLE_GENDER), _capitalised(_GENDER)
#: A capitalised word without the 's of a genitive.
_NAME = rf"[{''.join(c for c in map(chr, range(0x2000)) if c.isupper())}][^\W\d_]*(?:[-'’](?![sS]\b)[^\W\d_]+)*\b"
#: Initials and particles before a name; they stay.
_BEFORE = r"(?:[^\W\d_]\.\ ?)*(?:(?:van|von|der|den|de|la|del|di|da|dos|du|bin|al)\ )*"
_NAME_WORD = re.compile(rf"(?<![^\W\d_]){_NAME}(?!(?<=\b[^\W\d_])\.)")

_ENTITY = re.compile(rf"""
    (?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
  | (?P<secret>\b[0-9a-fA-F]{{32,}}\b | (?<=password=)[^\s"']+)
  | (?P<ip>(?<![\d.])(?:\d{{1,3}}\.){{3}}\d{{1,3}}(?!\.?\d))
  | (?P<iban>\b[A-Z]{{2}}\d{{2}}(?:\ ?[A-Z0-9]{{4}}){{3,7}}(?:\ ?[A-Z0-9]{{1,3}})?\b)
  | (?P<card>(?<!\d)(?:\d{{13,19}}|(?:\d{{4}}\ ){{3}}\d{{1,7}}|(?:\d{{4}}-){{3}}\d{{1,7}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}})(?!\d))
  | (?P<phone>(?:\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?|\(\d{{2,4}}\)[ .-]?)\d{{2,4}}(?:[ .-]?\d{{2,4}}){{1,3}}(?!\d)
             | (?<!\d)\d{{3}}[.-]\d{{3}}[.-]\d{{4}}(?!\d))
  | (?P<ssn>(?<!\d)\d{{3}}-\d{{2}}-\d{{4}}(?!\d))
  | \b(?:(?P<title>{_TITLE})\b\.?\ (?:{_TITLE}\b\.?\ )*)?(?P<name>{_BEFORE}(?:{_FIRST}\b\ {_BEFORE})+{_NAME}
       | (?(title){_BEFORE}{_NAME}(?:\ {_BEFORE}{_NAME})?|(?!)))
""", re.VERBOSE)
#: A text without any of these holds no entity.
_HINT = re.compile(rf"[@]|\d[ ().-]*\d[ ().-]*\d|[0-9a-fA-F]{{32}}|\b[A-Z]{{2}}\d{{2}}\ ?[A-Z0-9]{{4}}|password=|\b(?:{_TITLE}|{_FIRST})\b")

_ALPHABETS = [("aeiou", "bcdfghklmnprstvz"), ("аеиоу", "бвгдзклмнпрст"), ("αειου", "βγδκλμνπρστ")]

Entity = tuple[int, int, str, str]  # begin, end, kind, the entity however it is written


def entities(text: str) -> list[Entity]:
    """All entities of a text in order. Names count word by word, so that a surname alone is the same surname."""
    found: list[Entity] = []
    if not _HINT.search(text):
        return found
    for m in _ENTITY.finditer(text):
        if m["name"]:
            words = list(_NAME_WORD.finditer(text, *m.span("name")))
            by_title = _TITLE_GENDER[m["title"].lower()] if m["title"] else ""
            # Where nothing tells the gender, the name gets a masculine form.
            gender = by_title or _GENDER.get(words[0][0].lower(), "m")
            for word in words:
                kind = f"surname {gender}" if word is words[-1] else f"given name {_GENDER.get(word[0].lower(), gender)}"
                found.append((*word.span(), kind, word[0].lower()))
        else:
            plain = m[0].lower() if m.lastgroup in ("email", "secret") else m[0] if m.lastgroup == "ip" else re.sub(r"[\W_]", "", m[0])
            # A phone number is the same with and without its country code.
            found.append((*m.span(), m.lastgroup, plain[-10:] if m.lastgroup == "phone" else plain))
    return _with_other_mentions(text, found)


def _with_other_mentions(text: str, found: list[Entity]) -> list[Entity]:
    """``found`` and all other capitalised mentions of its names, which would give the names away."""
    kinds: dict[str, str] = {}
    for _, _, kind, entity in found:
        if "name" in kind and len(entity) > 1 and entity not in _NOT_CARRIED:
            kinds.setdefault(entity, kind)
    if not kinds:
        return found
    mention = re.compile(rf"(?<![^\W\d_])(?:{'|'.join(map(re.escape, sorted(kinds, key=len, reverse=True)))})(?![^\W\d_])", re.IGNORECASE)
    out, at = [], 0
    for entity in [*found, None]:
        for m in mention.finditer(text, at, entity[0] if entity else len(text)):
            if m[0][0].isupper() and m[0].lower() in kinds:
                out.append((*m.span(), kinds[m[0].lower()], m[0].lower()))
        if entity:
            out.append(entity)
            at = entity[1]
    return out


def _numbers(key: bytes, *parts: object) -> Iterator[int]:
    """An endless stream of keyed pseudo-random numbers."""
    block = 0
    while True:
        yield from hashlib.blake2b(repr((*parts, block)).encode("utf-8", "surrogatepass"), key=key[:64]).digest()
        block += 1


def _like(text: str, numbers: Iterator[int]) -> str:
    """Other digits and letters in the places of digits and letters, vowels for vowels, in the same script."""
    out = []
    for c in text:
        letters = next((x for pair in _ALPHABETS for x in pair if c in x), "") or (_ALPHABETS[0][1] if c.isalpha() else "")
        letters = "0123456789" if c.isdigit() else letters
        out.append(letters[next(numbers) % len(letters)] if letters else c)
    return "".join(out)


def _check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    total = sum(sum(divmod(int(d) * (2 if i % 2 == 0 else 1), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _name(text: str, kind: str, key: bytes, attempt: int) -> str:
    """A pronounceable name in the script of ``text``, longer with each attempt, so names never run out."""
    script = next((i for i, pair in enumerate(_ALPHABETS) if any(c in "".join(pair) for c in text)), 0)
    vowels, consonants = _ALPHABETS[script]
    role, gender = kind.rsplit(" ", 1)
    numbers = _numbers(key, role, gender if role == "given name" else "", text, attempt)
    pick = lambda letters: letters[next(numbers) % len(letters)]
    stem = "".join(pick(consonants) + pick(vowels) for _ in range(2 + attempt)) + pick(consonants)
    # Given names, and Slavic surnames, end by gender.
    return stem + vowels[0] if gender == "f" and (role == "given name" or script == 1) else stem


def _iban_remainder(moved: str) -> int:
    """The remainder by 97 of an account number whose country and check digits come last, with letters as 10 to 35."""
    return int("".join(str(int(c, 36)) for c in moved)) % 97


def surrogate(kind: str, entity: str, key: bytes, attempt: int = 0) -> str:
    """The stand-in of an entity, written plainly."""
    if "name" in kind:
        return _name(entity, kind, key, attempt)
    numbers = _numbers(key, kind, entity, attempt)
    if kind == "email":
        local, domain = entity.rsplit("@", 1)
        name, top = domain.rsplit(".", 1)
        return f"{_like(local, numbers)}@{_like(name, _numbers(key, 'domain', domain))}.{top}"
    if kind == "ip":
        return ".".join(str(1 + next(numbers) % 254) for _ in range(4))
    if kind == "secret":
        return "".join("0123456789abcdef"[next(numbers) % 16] if c in "0123456789abcdef" else _like(c, numbers) for c in entity)
    if kind == "iban":
        account = _like(entity[4:].lower(), numbers).upper()
        return entity[:2] + f"{98 - _iban_remainder(account + entity[:2] + '00'):02d}" + account
    other = _like(entity, numbers)
    return other[:-1] + _check_digit(other[:-1]) if kind == "card" and _check_digit(entity[:-1]) == entity[-1] else other


def written_like(text: str, stand_in: str, kind: str) -> str:
    """A stand-in with the grouping or the case of the text that it replaces."""
    if kind in ("iban", "card", "phone", "ssn"):
        # What comes before, a country code, stays.
        places, plain = [i for i, c in enumerate(text) if c.isalnum()][-len(stand_in):], iter(stand_in)
        return "".join(next(plain) if i >= places[0] and c.isalnum() else c for i, c in enumerate(text))
    if text.isupper():
        return stand_in.upper()
    return stand_in.capitalize() if "name" in kind else stand_in


def replace(text: str, key: bytes, attempts: dict[tuple[str, str], int]) -> tuple[str, int]:
    """The text with all entities replaced, and their number."""
    out, at, found = [], 0, entities(text)
    for begin, end, kind, entity in found:
        stand_in = surrogate(kind, entity, key, attempts.get((_group(kind), entity), 0))
        out += text[at:begin], written_like(text[begin:end], stand_in, kind)
        at = end
    return "".join(out) + text[at:], len(found)


def _group(kind: str) -> str:
    """Kinds within which stand-ins must differ. A surname is the same for both genders."""
    return "surname" if kind.startswith("surname") else kind


def _mapped(df: DataFrame, row: Callable[[tuple], list[tuple]], schema: str) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([x for r in batch.itertuples(index=False) for x in row(r)], columns=names)

    return df.mapInPandas(run, schema)


def attempts_needed(mentioned: DataFrame, key: bytes) -> DataFrame:
    """Entities (``kind``, ``entity``) whose first stand-in collides, with the ``attempt`` that does not."""
    every = stored(mentioned.select("kind", "entity").distinct().withColumn("attempt", F.lit(0)), "entities")
    current = every
    while True:
        given = stored(_mapped(current, lambda r: [(*r, surrogate(r.kind + " m" * (r.kind == "surname"), r.entity, key, r.attempt))],
                               "kind string, entity string, attempt int, stand_in string"), "stand-ins")
        owners = given.groupBy("kind", "stand_in").agg(F.min(F.struct("attempt", "entity")).alias("owner"))
        real = every.select("kind", F.col("entity").alias("stand_in"), F.lit(True).alias("real"))
        judged = given.join(owners, ["kind", "stand_in"]).join(real, ["kind", "stand_in"], "left")
        collides = (F.struct("attempt", "entity") != F.col("owner")) | F.coalesce("real", F.lit(False))
        current = stored(judged.select("kind", "entity", (F.col("attempt") + collides.cast("int")).alias("attempt"),
                                       collides.alias("collides")), "attempts")
        if current.where("collides").isEmpty():
            return current.where("attempt > 0").select("kind", "entity", "attempt")
        current = current.drop("collides")


def replace_entities(docs: DataFrame, key: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with all entities in ``text`` replaced, and their number as ``n_replaced``, in place of a column of this name.

    Columns and their order stay.  A null text stays null, and texts without entities stay as
    they are.  Raises ValueError for an empty key, whose stand-ins anybody could work out.
    """
    if not key:
        raise ValueError("the key must not be empty")
    docs = docs.drop("n_replaced", "_row", "_retried", "_new")
    row = F.xxhash64(doc_id, text)
    texts = docs.where(F.col(text).isNotNull()).select(row.alias("row"), F.col(text).alias("text"))
    mentioned = stored(_mapped(texts, lambda r: [(r.row, _group(k), e) for k, e in {x[2:] for x in entities(r.text)}],
                               "row bigint, kind string, entity string"), "mentions")
    retried = stored(mentioned.distinct().join(attempts_needed(mentioned, key), ["kind", "entity"]).groupBy("row").agg(
        F.collect_list(F.struct("kind", "entity", "attempt")).alias("_retried")), "retried")
    # Few documents hold such an entity as a rule; from the stored size Spark sees whether a broadcast will do.
    joined = docs.withColumn("_row", row).join(retried.withColumnRenamed("row", "_row"), "_row", "left")

    @F.pandas_udf("text string, n int")
    def replaced(texts: pd.Series, retries: pd.Series) -> pd.DataFrame:
        done = [(None, 0) if t is None else replace(t, key, {(x["kind"], x["entity"]): x["attempt"] for x in (() if r is None else r)})
                for t, r in zip(texts, retries)]
        return pd.DataFrame(done, columns=["text", "n"])

    found = joined.withColumn("_new", replaced(F.col(text), F.col("_retried")))
    return found.select(*[F.col("_new.text").alias(c) if c == text else F.col(c) for c in docs.columns],
                        F.col("_new.n").alias("n_replaced"))
