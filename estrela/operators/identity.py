"""Customers registered under several ids, found by birth date and almost equal names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from estrela.operators.graph import Steps, connected_components


def letters_and_digits(name: str) -> str:
    """A name as it is compared: 'João D''Ávila ' gives 'JOAODAVILA'."""
    return "".join(c for c in unicodedata.normalize("NFD", name).upper() if c.isalnum())


def name_keys(names: DataFrame) -> DataFrame:
    """The columns of names once for every key of `nome`, with chave, posicao and inteiro.

    A name has itself as a key and everything that leaving out one character
    gives. Two names are one character apart in just two cases: one of them is
    the other without a character (they meet at posicao 0, the shorter one with
    `inteiro`), or both agree once the character at the same posicao is left
    out. No two other names of one birth date need to be compared.
    """
    keys = F.expr("""concat(
        array(named_struct('chave', md5(nome), 'posicao', 0, 'inteiro', true)),
        flatten(transform(
            transform(sequence(1, length(nome)), i -> named_struct('i', i, 'rest', md5(concat(left(nome, i - 1), substring(nome, i + 1))))),
            k -> array(named_struct('chave', k.rest, 'posicao', 0, 'inteiro', false),
                       named_struct('chave', k.rest, 'posicao', k.i, 'inteiro', false)))))""")
    return names.select("*", F.inline(keys))


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customers with at least one match: id_cliente, the person's id_pessoa and its number of ids.

    `customers` are current typed customers. Two match if they share a birth
    date and their names, compared by letters and digits, are equal or one
    inserted, deleted or replaced character apart. Matches join customers into
    persons, named for their smallest id. Customers without a birth date or
    without any letter or digit in their name match nobody.

    Equal names of one day are compared once, however many customers have
    them, and a key holds few different names: those that one character can
    tell apart. So a birth date that many customers share costs no more.
    """
    @F.pandas_udf("string")
    def compared(names: pd.Series) -> pd.Series:
        return names.map(letters_and_digits)

    steps = Steps(customers.sparkSession, "duplicate-customers")
    known = steps.save("customers", customers.filter("data_nascimento is not null and nome is not null").select(
        "id_cliente", "data_nascimento", compared("nome").alias("nome")).filter("nome <> ''"))
    same = ["data_nascimento", "nome"]
    names = steps.save("names", known.groupBy(*same).agg(F.min("id_cliente").alias("id"), F.count("*").alias("n")))

    met = Window.partitionBy("data_nascimento", "chave", "posicao")
    # A longer name links with the shorter one, not with others that lack the same character.
    centre = F.min(F.when(F.col("inteiro") | (F.col("posicao") > 0), F.col("id"))).over(met)
    links = name_keys(names.drop("n")).select(F.col("id").alias("a"), centre.alias("b")).filter("a <> b")
    joined = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("id_pessoa"))
    of_name = names.join(joined, "id", "left").withColumn("id_pessoa", F.coalesce("id_pessoa", "id"))
    persons = of_name.groupBy("id_pessoa").agg(F.sum("n").alias("n_ids")).filter("n_ids > 1")
    return known.join(of_name.join(persons, "id_pessoa").select(*same, "id_pessoa", "n_ids"), same).select("id_cliente", "id_pessoa", "n_ids")
