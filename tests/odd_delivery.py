"""A small edge-case dataset for tests. All names, ids and corrupted texts are synthetic."""

import random
from datetime import UTC, datetime, timedelta

START = datetime(2026, 5, 1, tzinfo=UTC)
# Skewed key: accounts for about a third of the rows of every table, and dozens of physical cards.
HOT_CUSTOMER = "C-hot"

_IDS = [f"C-{number:03}" for number in range(150)]
_EDGE_CASE_IDS = [
    " C-001",
    "c-002",
    'C-"q",\\',
    "C-a\nb",
    "C-a\r\nb",
    "C-\U0001f600",
    "C-\uffee",
    "#C",
]
_MISSING_VALUES = [None, None, "", " ", "NaN", " n/a ", "None", "\tnull", "\u00a0nan"]
_TIME_FORMATS = ["%Y-%m-%d %T", " %Y-%m-%d %T", "%Y-%m-%d", "%d/%m/%Y %T", "%d/%m/%Y"]
_INVALID_TIMES = [
    "2026-05-01T10:00:00",
    "1/5/2026",
    "31/02/2026",
    "946684800",
    "2026-05-01 24:00:00",
]
_EDGE_CASE_AMOUNTS = [
    "$ 1,234.50",
    "-$5",
    "1.005",
    "12,50",
    "125e-2",
    "(5.00)",
    "1e17",
    "0",
    "7e11",
]
# Offsets exactly on each window boundary and one second to either side.
_BOUNDARY_OFFSETS = [
    timedelta(days=days, seconds=second)
    for days in (-60, 0, 31, 60)
    for second in (-1, 0, 1)
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate five raw tables with nulls, duplicates, key conflicts, orphans, ties and a hot key."""
    rng = random.Random(seed)

    def maybe_corrupt(value, *edge_cases, probability=0.08):
        return (
            rng.choice([*edge_cases, *_MISSING_VALUES])
            if rng.random() < probability
            else value
        )

    def random_category(*values):
        formatter = rng.choice(
            [str, str, str.upper, str.title, " {} ".format, "{}\t".format]
        )
        return maybe_corrupt(
            formatter(rng.choice(values)).replace(" ", rng.choice([" ", " ", "  "])),
            "\t",
        )

    def random_timestamp(first_day, last_day):
        if rng.random() < 0.2:
            return START + rng.choice(_BOUNDARY_OFFSETS)
        return START + timedelta(
            seconds=rng.randint(first_day * 86_400, last_day * 86_400)
        )

    def format_raw_timestamp(time):
        epochs = [f"{time.timestamp():.0f}", f"{time.timestamp():.0f}750"]
        return maybe_corrupt(
            rng.choice([*map(time.strftime, _TIME_FORMATS), *epochs]), *_INVALID_TIMES
        )

    def random_customer_id():
        if rng.random() < 1 / 3:
            return HOT_CUSTOMER
        return maybe_corrupt(rng.choice(_IDS + _EDGE_CASE_IDS), "C-unknown", "C-gone")

    def make_customer(customer_id):
        return {
            "customer_id": customer_id,
            "national_id": maybe_corrupt(
                rng.choice(["0", f"{rng.randrange(300):011}"])
            ),
            "name": maybe_corrupt(f"Persona {rng.randrange(50)}", " Ñandú,\n'x' "),
            "birth_date": format_raw_timestamp(random_timestamp(-50_000, 500)),
            "city": random_category(
                "san quelmo", "tarvaleña", "río pelvano", "o'llano.sur"
            ),
            "acquisition_channel": random_category("app", "web", "sucursal"),
            "account_status": random_category("activa", "cerrada"),
            "registered_at": format_raw_timestamp(random_timestamp(-900, 10)),
        }

    def make_card(customer_id, card_types, first_day, last_day):
        issued_at = random_timestamp(first_day, last_day)
        activated_at = issued_at + (random_timestamp(-2, 40) - START)
        return {
            "card_id": maybe_corrupt(f"K-{rng.randrange(900)}"),
            "customer_id": customer_id,
            "card_type": random_category(*card_types),
            "status_code": rng.choice([1, 2, -3, None]),
            "issued_at": format_raw_timestamp(issued_at),
            "activated_at": (
                format_raw_timestamp(activated_at) if rng.random() < 0.7 else None
            ),
        }

    def make_transaction():
        day_range = (-100, 100) if rng.random() < 0.97 else (-500, -400)
        return {
            "transaction_id": maybe_corrupt(f"T-{rng.randrange(9000)}"),
            "customer_id": random_customer_id(),
            "occurred_at": format_raw_timestamp(random_timestamp(*day_range)),
            "amount": maybe_corrupt(f"{rng.uniform(-20, 90):.2f}", *_EDGE_CASE_AMOUNTS),
            "transaction_type": random_category("top up", "top_up", "pago", "all"),
            "is_refund": random_category("sí", "si", "0", "no", "false", "yes", "1.0"),
            "merchant_code": maybe_corrupt(f"M-{rng.randrange(12)}", probability=0.6),
        }

    def make_interaction():
        return {
            "interaction_id": maybe_corrupt(f"I-{rng.randrange(2000)}"),
            "customer_id": random_customer_id(),
            "campaign": random_category("piloto tarjeta fisica q2", "ahorro"),
            "channel": random_category("sms", "correo"),
            "responded": random_category("true", "n", "t"),
            "contacted_at": format_raw_timestamp(random_timestamp(-150, 60)),
        }

    def make_merchant():
        return {
            "merchant_code": maybe_corrupt(f"M-{rng.randrange(10)}"),
            "merchant_name": maybe_corrupt("Tienda"),
            "category": maybe_corrupt(
                random_category("comida", "viajes", "ropa"), probability=0.4
            ),
        }

    customer_ids = [*_IDS, *_EDGE_CASE_IDS, *[HOT_CUSTOMER] * 70, None, "null"]
    tables = {
        "customers": [make_customer(customer_id) for customer_id in customer_ids],
        "cards": [
            make_card(customer_id, ["virtual", "v"], -400, 10)
            for customer_id in customer_ids[8:]
        ]
        + [
            make_card(
                random_customer_id(), ["fisica", "física", "f", "f", "all"], 0, 45
            )
            for _ in range(230)
        ],
        "transactions": [make_transaction() for _ in range(2500)],
        "marketing_interactions": [make_interaction() for _ in range(500)],
        "merchant_catalog": [make_merchant() for _ in range(14)],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        rng.shuffle(rows)
    return tables
