"""Small landing folders for tests."""

import os
from datetime import date

D1, D2, D3 = date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3)


def write_day(root, day, lines, name="part-00000.json"):
    """Write one JSON Lines file into the day folder of a landing root."""
    folder = os.path.join(root, f"date={day.isoformat()}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        if lines:
            f.write("\n".join(lines) + "\n")
    return folder
