"""Test every label repair stem and the rule precedence using hard-coded synthetic labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketloom.functions.text import strip
from basketloom.plans.reviews.repair import repair_category, repair_subcategory
from basketloom.sources.tables import create_small_df
from tests.support import collect_sorted_rows

# The last label for a rule also contains a stem from the next rule, to check that the earlier rule takes precedence.
CATEGORIES = {
    "Проблемы в работе приложения": [
        "ПРОБЛЕМА",
        "ошибки",
        "сбой",
        "не работает",
        "заказ с ошибкой",
    ],
    "Качество сервиса доставки": ["Доставка", "курьеры", "заказы", "бонус за заказ"],
    "Программа лояльности и акции": [
        "бонусы",
        "акция",
        "скидки",
        "лояльность",
        "помощь со скидкой",
    ],
    "Работа службы поддержки": ["Поддержка", "помощник"],
    "Общие и прочие отзывы": ["", "неработающее", "сбои", "цены"],
}
SUBCATEGORIES = {
    "Проблемы в работе приложения": {
        "Проблемы с интерфейсом (UI/UX)": [
            "интерфейс",
            "UI",
            "Linux",
            "неудобно",
            "вход неудобный",
        ],
        "Проблема с авторизацией/входом": [
            "авторизация",
            "Вход",
            "логин",
            "оплата после входа",
        ],
        "Проблемы с оплатой": ["оплата", "платежи"],
        "Технические сбои и ошибки": ["", "платёж", "товар"],
    },
    "Качество сервиса доставки": {
        "Проблемы с качеством товаров": [
            "качество",
            "товары",
            "продукты",
            "забыли товар",
        ],
        "Проблемы с составом заказа": [
            "состав",
            "комплектация",
            "забыли",
            "опоздали и забыли",
        ],
        "Длительное ожидание доставки": [
            "время",
            "опоздал",
            "долго",
            "хорошо, но долго",
        ],
        "Положительный отзыв о доставке": ["позитив", "хорошо", "отлично"],
        "Отмена заказа": ["", "спасибо"],
    },
    "Общие и прочие отзывы": {
        "Положительный общий отзыв": [
            "позитивный",
            "хороший",
            "отличный",
            "Спасибо",
            "предложение отличное",
        ],
        "Предложения по улучшению": [
            "предложение",
            "улучшение",
            "добавьте",
            "сравнение и улучшение",
        ],
        "Сравнение с конкурентами": ["конкуренты", "сравнение"],
        "Негативный общий отзыв": ["", "долго"],
    },
    "Работа службы поддержки": {"the most frequent": ["", "хорошо", "вход"]},
}


def assert_repairs(spark, repair_expr, cases: dict[str, list[str]]) -> None:
    expected = {raw: label for label, raw_labels in cases.items() for raw in raw_labels}
    labels_df = create_small_df(spark, [(raw,) for raw in expected], "raw string")
    assert dict(collect_sorted_rows(labels_df.select("raw", repair_expr))) == expected


def test_repairs_categories(spark):
    assert_repairs(spark, repair_category(F.col("raw")), CATEGORIES)


@pytest.mark.parametrize("category", SUBCATEGORIES)
def test_repairs_subcategories(spark, category):
    repair_expr = repair_subcategory(
        F.col("raw"), F.lit(category), F.lit("the most frequent")
    )
    assert_repairs(spark, repair_expr, SUBCATEGORIES[category])


def test_strip_removes_exactly_unicode_whitespace_and_information_separators(spark):
    code_points = [
        *range(0x100),
        *range(0x1670, 0x1810),
        *range(0x2000, 0x2070),
        0x3000,
        0xFEFF,
    ]
    characters_df = create_small_df(
        spark, [(chr(code),) for code in code_points], "text string"
    )
    expected = [(chr(code),) for code in code_points if chr(code).isspace()]
    assert collect_sorted_rows(characters_df.filter(strip("text") == "")) == expected
