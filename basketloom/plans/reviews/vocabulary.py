"""Russian-language constants for review labelling: JSON keys, default labels and repair rules."""

from __future__ import annotations

# Keys used in labelled files, model answers and saved results.
REVIEW_KEY = "отзыв"
CATEGORY_KEY = "категория"
SUBCATEGORY_KEY = "подкатегория"
TAGS_KEY = "теги"
TAGS_TEXT_KEY = "теги_строка"

APP_PROBLEMS = "Проблемы в работе приложения"
DELIVERY_QUALITY = "Качество сервиса доставки"
GENERAL = "Общие и прочие отзывы"
GENERAL_PRAISE = "Положительный общий отзыв"

# Default tags for reviews left untagged, and the stems that mark a category as positive.
GENERAL_TAG = "общий"
POSITIVE_TAG = "позитив"
NEGATIVE_TAG = "негатив"
POSITIVE_STEMS = ("положительный", "отличн", "хорош")

# Repair rules map each label to its keyword stems and are evaluated in order. The last label is the default.
CATEGORY_RULES = {
    APP_PROBLEMS: ("проблем", "ошибк", "сбой", "не работ"),
    DELIVERY_QUALITY: ("доставк", "курьер", "заказ"),
    "Программа лояльности и акции": ("бонус", "акци", "скидк", "лояльност"),
    "Работа службы поддержки": ("поддержк", "помощ"),
    GENERAL: (),
}
SUBCATEGORY_RULES = {
    APP_PROBLEMS: {
        "Проблемы с интерфейсом (UI/UX)": ("интерфейс", "ui", "ux", "неудобн"),
        "Проблема с авторизацией/входом": ("авториз", "вход", "логин"),
        "Проблемы с оплатой": ("оплат", "платеж"),
        "Технические сбои и ошибки": (),
    },
    DELIVERY_QUALITY: {
        "Проблемы с качеством товаров": ("качеств", "товар", "продукт"),
        "Проблемы с составом заказа": ("состав", "комплект", "забыли"),
        "Длительное ожидание доставки": ("время", "опоздал", "долго"),
        "Положительный отзыв о доставке": ("позитив", "хорош", "отличн"),
        "Отмена заказа": (),
    },
    GENERAL: {
        GENERAL_PRAISE: ("позитив", "хорош", "отличн", "спасиб"),
        "Предложения по улучшению": ("предложен", "улучшен", "добавьт"),
        "Сравнение с конкурентами": ("конкурент", "сравнен"),
        "Негативный общий отзыв": (),
    },
}
