"""Personal data replaced by made-up values of the same kind and form.

Mail addresses, phone and card numbers, IP addresses and names after a title are found by
pattern. A keyed hash turns each value into its surrogate, so the same value becomes the same
surrogate in every document and without the key nobody can tell which. A table of all
distinct values checks that no two share a surrogate and that no surrogate is a real value.

Names are replaced word by word, so a surname has one surrogate with and without a first name.
The words of a document's names are also replaced where they stand without a title. A person
whom the document never names with a title is not found. All of it is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored

MALE, FEMALE = "Mr|Herr|Monsieur|Señor|Господин", "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Госпожа"
KINDS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![0-9])",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"
             r"|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?![0-9])|(?<![0-9-])[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}(?![0-9-])",
    "name": rf"(?<![\p{{L}}])(?:{MALE}|{FEMALE})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
TRIES = 30  # hashes for a value whose surrogate is taken
IS_NAME = r"value not like '%@%' and value rlike '^\\p{L}.* '"
#: All but mail addresses begin with one of a few characters; only there are their patterns tried.
BEGINNING = "(?=[0-9+(" + "".join(sorted({title[0] for title in f"{MALE}|{FEMALE}".split("|")})) + "])"
OTHERS = f"{BEGINNING}(?:" + "|".join(f"(?:{p})" for kind, p in KINDS.items() if kind != "email") + ")"
PATTERN = f"(?:{KINDS['email']})|{OTHERS}"
#: First names by script and gender.
FIRST_NAMES = {
    ("latin", "male"): "Adam Bruno Carl David Erik Felix Hugo Ivan Jonas Leon Martin Oscar Paul Robert Simon Victor",
    ("latin", "female"): "Alice Bella Clara Diana Elena Flora Greta Hanna Irene Julia Laura Maria Nora Olivia Rosa Vera",
    ("cyrillic", "male"): "Андрей Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Юрий",
    ("cyrillic", "female"): "Алла Вера Галина Дарья Елена Жанна Зоя Ирина Кира Лидия Мария Нина Ольга Раиса Софья Юлия",
}
#: Syllables of made-up surnames, by script.
SYLLABLES = {
    "latin": "ba de fi go hu ka le mi no pu ra se ti vo wa zu",
    "cyrillic": "ба ве ги до жу ка ле ми но пу ра се ти фо ха зу",
}


def _array(words: str) -> str:
    return "array(" + ", ".join(f"'{w}'" for w in words.split()) + ")"


def _name(script: str) -> str:
    """A first name of the list for the gender, then or for surnames one made of syllables."""
    def made_up(length: str) -> str:
        return (f"initcap(array_join(transform(sequence(1, {length}), i -> get({_array(SYLLABLES[script])}, "
                "cast(conv(substring(digest, i, 1), 16, 10) as int))), ''))")
    listed = " ".join(f"when kind = '{gender}' and try_ = 0 then get({_array(FIRST_NAMES[script, gender])}, "
                      "cast(conv(substring(digest, 1, 1), 16, 10) as int))" for gender in ("male", "female"))
    ending = " || case when value rlike '[ая]$' then 'ва' when value rlike '[внй]$' then 'в' else 'ко' end"
    return (f"case {listed} when kind <> 'surname' then {made_up('2 + try_')} "
            f"else {made_up('4 + try_')}{ending if script == 'cyrillic' else ''} end")


def _surrogates(values: DataFrame, secret: str) -> DataFrame:
    """(kind, value, try_, surrogate) for (kind, value, try_): another ``try_`` gives another surrogate."""
    digits = "substring(stream, pmod(i, 64) + 1, 1)"
    # the country code of a phone number stays: up to the first separator, or its usual length without one
    kept_code = "regexp_extract(value, '^[+]([0-9]{1,3}(?![0-9])|[17]|[0-9]{2})', 0)"
    rows = (values.withColumn("secret", F.lit(secret))
            .withColumn("digest", F.expr("sha2(concat(secret, '/', value, '/', try_), 256)"))
            .withColumn("stream", F.expr("translate(digest, 'abcdef', '258369')"))
            .withColumn("letters", F.expr("translate(digest, '0123456789', 'ghklmnprst')")))
    swapped = (f"array_join(transform(split(substring(value, from_, 100000), ''), (c, i) -> case when c between '0' and '9' "
               f"then {digits} when lower(c) between 'a' and 'z' then substring(letters, pmod(i, 64) + 1, 1) else c end), '')")
    rows = rows.withColumn("from_", F.expr(
        f"case when value like '+%' then length({kept_code}) + 1 else 1 end"))
    return rows.select("kind", "value", "try_", F.expr(f"""case
        when kind <> 'data' and value rlike '[\\\\p{{IsCyrillic}}]' then {_name('cyrillic')}
        when kind <> 'data' then {_name('latin')}
        when value like '%@%' then concat(
            array_join(transform(split(substring_index(value, '@', 1), ''), (c, i) -> case
                when c between '0' and '9' then {digits} when c rlike '[A-Za-z]' then substring(letters, pmod(i, 64) + 1, 1)
                else c end), ''), repeat(substring(letters, 60, 1), try_), '@', substring(letters, 40, 6), '.example.com')
        when value rlike '^[0-9.]+$' and size(split(value, '[.]')) = 4 then array_join(transform(sequence(1, 4), i ->
            cast(cast(conv(substring(digest, 2 * i - 1, 2), 16, 10) as int) % 254 + 1 as string)), '.')
        else concat(substring(value, 1, from_ - 1), {swapped}) end""").alias("surrogate"))


def surrogate_table(values: DataFrame, secret: str) -> DataFrame:
    """(kind, value, surrogate) of distinct (kind, value): surrogates are distinct, and none is one of the values.

    Of values with the same surrogate the first keeps it; the others try again with another hash. A
    value that ``TRIES`` hashes can't replace ends the job with an error.
    """
    real = values.select(F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
    tried = stored(_surrogates(values.withColumn("try_", F.lit(0)), secret), "surrogates")
    for _ in range(TRIES):
        place = F.row_number().over(Window.partitionBy("surrogate").orderBy("try_", "value", "kind"))
        checked = (tried.join(real, "surrogate", "left").withColumn("place", place)
                   .withColumn("again", F.expr("real is not null or place > 1")))
        again = stored(checked.where("again").select("kind", "value", (F.col("try_") + 1).alias("try_")), "taken-surrogates")
        if again.isEmpty():
            return tried.select("kind", "value", "surrogate")
        kept = checked.where("not again").select("kind", "value", "try_", "surrogate")
        tried = stored(kept.union(_surrogates(again, secret)), "surrogates")
    raise ValueError(f"{again.count()} values have no surrogate after {TRIES} tries, such as one of kind {again.first()['kind']}")


def _name_words(places: DataFrame) -> DataFrame:
    """(text_id_, at, title, nth, kind, value), a row for each word of each name after its title."""
    male = ", ".join(f"'{title}'" for title in MALE.split("|"))
    return (places.where(IS_NAME).withColumn("parts", F.split("value", " "))
            .withColumn("title", F.expr("parts[0]"))
            .withColumn("first", F.expr(f"if(rtrim('.', title) in ({male}), 'male', 'female')"))
            .select("text_id_", "at", "title", F.posexplode(F.expr("slice(parts, 2, 2)")).alias("nth", "word"),
                    F.expr("size(parts) - 2").alias("last"), "first")
            .select("text_id_", "at", "title", "nth", F.expr("if(nth = last, 'surname', first)").alias("kind"),
                    F.col("word").alias("value")))


def has_personal_data(text: Column) -> Column:
    """Whether ``PATTERN`` is found in the text; mail addresses are only looked for in texts with an @."""
    return (text.contains("@") & text.rlike(KINDS["email"])) | text.rlike(OTHERS)


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, the number of replacements.

    Texts without any, empty and null ones stay as they are; so do all other columns and
    repeated rows. Only documents with personal data take part in the joins.
    """
    pattern = F.lit(PATTERN)
    docs = docs.drop("n_replaced")
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    marked = docs.withColumn("text_id_", F.when(has_personal_data(F.col("text")), F.sha2("text", 256)))
    texts = marked.where("text_id_ is not null").select("text_id_", F.posexplode(found).alias("at", "value"))
    places = stored(texts.distinct(), "personal-data")
    words = _name_words(places)
    data = places.where(f"not ({IS_NAME})").withColumn("kind", F.lit("data"))
    table = surrogate_table(data.select("kind", "value").union(words.select("kind", "value")).distinct(), secret)
    names = (words.join(table, ["kind", "value"]).groupBy("text_id_", "at", "title")
             .agg(F.array_sort(F.collect_list(F.struct("nth", "value", "surrogate"))).alias("words"))
             .select("text_id_", "at", F.expr("concat_ws(' ', title, words.surrogate)").alias("surrogate"),
                     F.expr("transform(words, x -> struct(x.value as word, x.surrogate as surrogate))").alias("words")))
    data = data.join(table, ["kind", "value"]).select("text_id_", "at", "surrogate")
    values = (data.unionByName(names, allowMissingColumns=True).groupBy("text_id_")
              .agg(F.array_sort(F.collect_list(F.struct("at", "surrogate"))).alias("values_"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("words")))).alias("words_"))
              .withColumn("names_", F.expr("case when size(words_) > 0 then map_from_entries(filter(words_, "
                                           "(x, i) -> i = 0 or get(words_, i - 1).word <> x.word)) end")).drop("words_"))
    changed = (marked.where("text_id_ is not null").join(values, "text_id_")
               .withColumn("pieces_", F.expr("split(text, '{}', -1)".format(PATTERN.replace("\\", "\\\\"))))
               .withColumn("tokens_", F.expr(r"case when names_ is not null then transform(pieces_, "
                                             r"x -> regexp_extract_all(x, '\\p{L}+|\\P{L}+', 0)) end"))
               .withColumn("n_replaced", F.expr("size(values_) + coalesce(size(filter(flatten(tokens_), "
                                                "w -> map_contains_key(names_, w))), 0)").cast("long"))
               .withColumn("pieces_", F.expr("coalesce(transform(tokens_, x -> array_join(transform(x, "
                                             "w -> coalesce(element_at(names_, w), w)), '')), pieces_)"))
               .withColumn("text", F.expr("array_join(transform(pieces_, (x, i) -> "
                                          "concat(x, coalesce(get(values_, i).surrogate, ''))), '')")))
    columns = [*docs.columns, "n_replaced"]
    return marked.where("text_id_ is null").withColumn("n_replaced", F.lit(0).cast("long")).select(columns).union(
        changed.select(columns))
