"""Calendar expressions that map a step (a 1-based hour index) to days, weeks and 30-day months."""

from riskmart.functions.expressions import sql_string_list

STEPS_PER = {"HOUR": 1, "DAY": 24, "WEEK": 168, "FORTNIGHT": 336, "MONTH": 720}
PERIODS_OF_DAY = ("Night", "Morning", "Afternoon", "Evening")
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def period_number(step: str, unit: str) -> str:
    """Return the 1-based number of the day, week, fortnight or month containing a step."""
    return f"int(floor(({step} - 1L) / {STEPS_PER[unit]}) + 1)"


def hour_of_day(step: str) -> str:
    return f"int(pmod({step} - 1L, 24))"


def period_of_day(step: str, labels: tuple[str, ...] = PERIODS_OF_DAY) -> str:
    """Return the label of the six-hour period containing a step."""
    return f"get(array({sql_string_list(labels)}), int({hour_of_day(step)} div 6))"


def calendar_columns(step: str) -> dict[str, str]:
    """Return the seven time dimension attributes. ``is_night`` starts at 22:00, two hours before the Night period."""
    hour = hour_of_day(step)
    day = period_number(step, "DAY")
    weekday = f"pmod({day} - 1, 7)"
    return {
        "hour_of_day": hour,
        "period_of_day": period_of_day(step),
        "day_number": day,
        "day_of_week": f"get(array({sql_string_list(WEEKDAYS)}), {weekday})",
        "week_number": period_number(step, "WEEK"),
        "is_night": f"({hour} NOT BETWEEN 6 AND 21)",
        "is_weekend": f"({weekday} >= 5)",
    }
