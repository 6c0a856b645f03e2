"""Generate small random source tables from a few edge-case values, so that keys collide and every rule is exercised.

All data is synthetic, including the reviews, the model replies and the deliberately malformed files.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from basketloom.plans.mart.rules import STEP_NO_BY_EVENT
from basketloom.plans.reviews.vocabulary import APP_PROBLEMS, DELIVERY_QUALITY, GENERAL

DAYS = [
    date(2023, 9, 29),
    date(2023, 10, 2),
    *(date(2025, 7, day) for day in (1, 20, 21)),
]
DAYS += [date(2025, 8, day) for day in (4, 12, 13, 14, 16, 18, 19)]
USERS = ["busy"] * 6 + [
    "1",
    "01",
    "я",
    "Z",
    "z ",
    "cheat",
    "rare1",
    "rare2",
    "",
    "unknown",
    None,
]
ORDER_IDS = ["same"] * 25 + [""] + [f"o{i}" for i in range(120)]
STORES = ["007", "007", "7", "d2", "closed", "shop", "nowhere", "", None]
AMOUNTS = [
    Decimal(text) for text in ("0", "0.001", "-5.5", "100", "249.99", "123456789.123")
] + [None]
PLACES = ["Уфа", "Омск", "", "unknown", None]
NBSP = "\N{NO-BREAK SPACE}"

TEXTS = [
    "Всё хорошо",
    "Курьер опоздал",
    ' с пробелами, "кавычками"\nи строкой ',
    "{скобки} 100% \\n",
    "🙂" * 230,
]
TEXTS += ["a\rb\r\nc", "Долго " * 60, "#1", "\N{LINE SEPARATOR}x\N{LINE SEPARATOR}y"]
CATEGORIES = [
    APP_PROBLEMS,
    DELIVERY_QUALITY,
    GENERAL,
    "Отличный магазин",
    "",
    " " + GENERAL,
]
SUBCATEGORIES = ["Проблемы с оплатой", "Отмена заказа", "Прочее", ""]
TAGS = [
    "оплата",
    "Оплата картой",
    "курьер",
    "ёж",
    "50%",
    "a.c",
    "",
    "очень_длинный_тег_" * 3,
    " тара",
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    return {
        "order_facts": generator.with_repeats(generator.order, 330),
        "order_economics": generator.with_repeats(generator.economics, 400),
        "app_events": generator.with_repeats(generator.event, 1500),
        "app_events_wide": generator.with_repeats(generator.event, 900),
        "newcomers": [
            {
                "user_id": generator.choice(USERS[5:]),
                "first_date": generator.choice([*DAYS, None]),
            }
            for _ in range(12)
        ],
        "fraud_users": [
            {"user_id": user_id}
            for user_id in ("cheat", "cheat", None, "", "unknown", "absent")
        ],
        "stores": [
            {"code": "007", "subfrmt": "Даркстор", "open_dt": DAYS[0]},
            {"code": "007", "subfrmt": "Даркстор", "open_dt": DAYS[0]},
            {"code": "d2", "subfrmt": "Мини Даркстор+", "open_dt": DAYS[0]},
            {"code": "d2", "subfrmt": None, "open_dt": DAYS[0]},
            {"code": "7", "subfrmt": "даркстор", "open_dt": DAYS[0]},
            {
                "code": "closed",
                "subfrmt": "Даркстор",
                "open_dt": DAYS[0],
                "close_dt": date(2099, 1, 1),
            },
            {"code": "shop", "subfrmt": "Даркстор"},
        ],
        "supplier_sales": generator.with_repeats(generator.sale, 300),
        "articles": [
            {
                "art_id": article_id,
                "art_grp_lvl_3_name": generator.choice(PLACES),
                "art_grp_2_lvl_1_name": generator.choice(PLACES),
            }
            for article_id in (1, 2, 2, 3, 4, 5)
        ],
        "review_files": generator.review_files(),
        "reviews": [generator.review(i * 7 - 50) for i in range(260)],
        "glyph_builds": [generator.build(i * 3 - 20) for i in range(203)],
    }


class _RowGenerator(random.Random):
    def with_repeats(self, row_factory, count: int) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        return rows + self.choices(rows, k=count // 10)

    def pick(self, **choices) -> dict:
        return {column: self.choice(values) for column, values in choices.items()}

    def some(self, values: list, max_length: int) -> list | None:
        return (
            None
            if self.random() < 0.1
            else self.choices(values, k=self.randint(0, max_length))
        )

    def moment(self, day: date, day_offsets: tuple[int, ...] = (0,)) -> datetime:
        return datetime(
            day.year, day.month, day.day, self.choice([0, 12, 23])
        ) + timedelta(self.choice(day_offsets))

    def arrival(self, day: date) -> datetime:
        return self.moment(day, (-1, 0, 0, 0, 1, 5, 6, 700))

    def order(self) -> dict:
        day = self.choice(DAYS)
        return self.pick(
            order_id=ORDER_IDS,
            user_id=USERS,
            created_date=[self.moment(day), self.moment(day), None],
            is_cancelled=[0] * 12 + [1, 2, None],
            order_source=["Own wl2"] * 9 + ["Аптеки Собственные", "own wl2", None],
            order_type=["Доставка"] * 4 + ["Самовывоз", "доставка", None],
            os_name=["iOS", "ios", "ANDROID", "", None],
            app_version=["8.9", "8.10", "", None],
            store_id=STORES,
            store_format=["shop"] * 8 + ["Sellers/BH", None],
            whs_frmt=["МД"] * 5 + ["БФ", "МА", "МК", "MA", None],
            whs_city=PLACES,
            qr_code_s=[*AMOUNTS, None, None],
            final_price=[*AMOUNTS, None, None],
            initial_price=AMOUNTS,
            loyalty_card_id=[9, 10, *[None] * 200],
        ) | {
            "created_dt": day,
            "list_sku": self.some([*map(str, range(14)), "01", "", None], 11),
            "loaded_at": self.arrival(day),
        }

    def economics(self) -> dict:
        day = self.choice(DAYS)
        amounts = dict.fromkeys(
            ("cm_net_amt", "dct_promo_amt", "dct_amt", "net_revenue", "cm2_amt"),
            AMOUNTS,
        )
        row = self.pick(
            order_id=[*ORDER_IDS, None],
            coupon_name=["SALE", "sale", "SALE ", "", None],
            **amounts,
        )
        return row | {"create_date": day, "loaded_at": self.arrival(day)}

    def event(self) -> dict:
        day = self.choice(DAYS[2:])
        user_id = self.choice(USERS)
        return self.pick(
            event_id=range(150),
            event_name=[
                *STEP_NO_BY_EVENT,
                *["app_launch", "delivery_purchase_verified"] * 4,
                "App_Launch",
                None,
            ],
            os_name=["ios", "ios", "iOS", "android", "", None],
            service_name=["Express"] * 9
            + ["apteka", "DOSTAVKA", "cosmetic", "MarKet", " market", "", None]
            + ["12", "-128", "+0127", "128", " 1", "1\n", "1.0", "0" * 30],
            delivery_type=["Delivery"] * 4 + ["pickup", "", None],
            city=PLACES,
            store_id=STORES,
            appmetrica_device_id=[
                Decimal(2**64 - 1 - len(user_id or "")),
                Decimal(USERS.index(user_id) * 3),
                None,
            ],
            card_number=[f"c{user_id}", "", "unknown", None] * 150 + ["9"],
            appsflyer_id=["f1", "f2", "", None],
            app_version_name=["8.9", "8.10", "unknown", None],
            order_id=[*ORDER_IDS, "ghost", None],
        ) | {
            "event_date": day,
            "user_id": user_id,
            "ts": self.moment(day),
            "ab": self.some([*"abcdefgh", "A", "", None], 10),
            "loaded_at": self.arrival(day),
        }

    def sale(self) -> dict:
        day = self.choice(
            [date(2025, 5, 31), date(2025, 7, 1), date(2025, 7, 31), date(2025, 8, 1)]
        )
        supplier_names = [
            "ООО «Ромашка»",
            "../../etc",
            ' a, "b" %2F ',
            "Я" * 300,
            "",
            None,
        ]
        supplier_id = self.choice([1] * 12 + [2] * 6 + [-3, None, *range(10, 34)])
        return self.pick(
            month_id=[f"{day:%Y%m}"] * 6 + ["202507", "202507 "],
            branch_name=PLACES,
            frmt_dc=["МД", "БФ", "МК", "МА", "MA", "", None],
            art_id=[1, 2, 3, 4, 9, None],
            cntr_code=["007", "007", "7", None],
            cntr_name=[None] if supplier_id == -3 else supplier_names,
            art_name=[*TEXTS[:4], "a\rb", "ends in \\", '"', "", None],
            art_code=["0012", None],
            is_promo_from_aum=[0, 1, None],
            qnty=AMOUNTS,
            cp_sum=AMOUNTS,
            cp_sum_wo_nds=AMOUNTS,
        ) | {
            "calc_dt": day,
            "year_id": 2025,
            "week_id_2": 202527,
            "cntr_kis_id": supplier_id,
        }

    def build(self, build_id: int) -> dict:
        glyph_ids = self.some(["2", "10", "7", "07", " 7", ""], 6)
        win_rate = self.choice(
            [self.random()] * 10 + [0.0, 1.0, -0.1, 1.5, float("nan"), None]
        )
        return {
            "build_id": build_id,
            "glyph_ids": None if glyph_ids is None else ",".join(glyph_ids),
            "win_rate": win_rate,
        }

    def json_object(self, values_by_key: dict[str, list]) -> str:
        """Return a JSON object string in which each key may be missing or duplicated."""
        pairs = [
            json.dumps({key: self.choice(values)}, ensure_ascii=self.random() < 0.2)[
                1:-1
            ]
            for key, values in values_by_key.items()
            for _ in range(self.choice([0, 1, 1, 1, 1, 1, 1, 1, 2]))
        ]
        return "{" + self.choice([", ", ",\n "]).join(pairs) + "}"

    def damaged(self, text: str, corruption_rate: float) -> str:
        if self.random() > corruption_rate:
            return text
        malformed = [
            text[:-1] + ",}",
            text.replace('"', "'"),
            text[: len(text) // 2],
            text + " x",
            text + "]",
            "",
        ]
        return self.choice(
            [
                *malformed,
                text.replace("\\n", "\n"),
                text[:-1] + ', "n": NaN}',
                text + ",1",
            ]
        )

    def answer(self) -> str:
        wrong_types = [5, None, True, ["x"], {"a": "b"}]
        similar_tags = [
            "ОПЛАТА",
            "плат",
            "курьеры опоздали",
            "еж",
            "5_%",
            "abc",
            "x" + TAGS[7],
            f"{NBSP}курьер",
        ]
        tags = [*TAGS, *similar_tags, 7, None]
        label_choices = {
            "категория": [
                *CATEGORIES,
                "СБОЙ",
                "мой заказ",
                "Скидки",
                "помощь",
                "нет",
                "без отзыва",
            ]
            * 2
            + wrong_types,
            "подкатегория": [
                *SUBCATEGORIES,
                "UI",
                "долго, хорош",
                "спасибо",
                "Прочее\t",
                "платёж",
            ]
            * 3
            + wrong_types,
            "теги": [self.choices(tags, k=self.randint(0, 9)) for _ in range(12)]
            + ["оплата", None],
        }
        answer_json = self.damaged(self.json_object(label_choices), 0.15)
        wrappers = [
            "Вот:\n```json\n%s\n```",
            "{bad} %s",
            "%s и {}",
            '{"итог": %s}',
            "{} %s",
            f"{NBSP}%s\n",
        ]
        return self.choice(["%s"] * 6 + wrappers) % answer_json

    def review(self, review_id: int) -> dict:
        provider = self.choice(
            ["ollama", "lm_studio", "localai", "text_gen_webui", "llamafile"] * 4
            + ["Ollama", None]
        )
        chat_template = (
            '{"choices": [{"message": {"content": "first", "content": %s}}, 5]}'
        )
        body_templates = {
            "ollama": '{"response": %s}',
            "llamafile": '{"content": %s}',
            "text_gen_webui": '{"results": [{"text": %s}]}',
        }

        def make_reply() -> dict | None:
            body = body_templates.get(provider, chat_template) % json.dumps(
                self.choice([self.answer()] * 15 + [" \n", 5, None])
            )
            reply = {
                "status": self.choice([200] * 12 + [399, 400, None]),
                "body": self.damaged(body, 0.1),
            }
            return self.choice([reply] * 20 + [{"status": 200, "body": None}, None])

        return {
            "review_id": review_id,
            "written_at": self.choice([self.moment(self.choice(DAYS))] * 5 + [None]),
            "review": self.choice(
                [*TEXTS, *[f"Отзыв {review_id}"] * 9, "", f" {NBSP}\n", None]
            ),
            "provider": provider,
            "replies": self.choice(
                [[make_reply() for _ in range(self.randint(0, 4))]] * 15 + [None]
            ),
        }

    def review_files(self) -> list[dict]:
        labelled_fields = {
            "отзыв": [*TEXTS[:3], *TEXTS[4:]] * 2
            + ["только здесь", "тоже только здесь", TEXTS[3], 5, None],
            "категория": [*CATEGORIES, 1],
            "подкатегория": [*SUBCATEGORIES, None],
            "теги": [self.choices([*TAGS, 3], k=self.randint(0, 4)) for _ in range(30)]
            + ["оплата", [{"a": 1}]],
        }
        objects_per_file = [
            [self.damaged(self.json_object(labelled_fields), 0.1) for _ in range(25)]
            for _ in range(4)
        ]
        files = [
            ("labelled", "hand.json", "[" + ",\n".join(json_objects))
            for json_objects in objects_per_file
        ]
        files.append(("labelled", "bare.json", '{"категория": "без отзыва"} {} { { {'))
        items = [
            *TEXTS,
            "",
            "5",
            '{"отзыв": "x"}',
            5,
            None,
            [1],
            {"отзыв": TEXTS[0]},
            {"отзыв": 1},
            {"текст": "x"},
        ]
        roots = [items, [], TEXTS[1], {"отзыв": TEXTS[0]}, None, 7.5]
        json_documents = [json.dumps(root) for root in roots] + [
            '[{"отзыв": "a", "отзыв": "b"}]',
            "",
            '["a"',
            '["a"] x',
        ]
        files += [("inbox", "a.json", document) for document in json_documents]
        for line_ending in ("\n", "\r\n"):
            buffer = io.StringIO()
            rows = [
                [i, self.choice([*TEXTS[:5], ""]), "x"][: self.randint(1, 3)]
                for i in range(25)
            ]
            csv.writer(buffer, lineterminator=line_ending).writerows(
                [[], ["id,", "review_column", "review_column"], [], *rows]
            )
            files.append(("inbox", "b.csv", buffer.getvalue()))
        csv_contents = [
            '"review_column"\n""\n\n \nsize 5" ok\n"a""",b',
            "text\nx\n",
            " review_column\nx",
            "review_column",
        ]
        files += [("inbox", "c.csv", content) for content in [*csv_contents, ""]]
        text_content = "\r\n".join([*TEXTS, "", f"{NBSP}\t", "\x1cx\vy\x85\x1f"])
        files += [("inbox", name, text_content) for name in ("d.txt", "e.JSON")]
        files += [("inbox", "empty", ""), ("other", "f.txt", "x")]
        self.shuffle(files)
        columns = ("folder", "file_name", "content")
        return [
            {
                "file_id": i * 5 - 9,
                "loaded_at": self.moment(DAYS[-1]),
                **dict(zip(columns, file)),
            }
            for i, file in enumerate(files)
        ]
