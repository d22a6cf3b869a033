"""English names of Russian cities and regions, generated by transliteration."""

from __future__ import annotations

import re

# The simplified BGN/PCGN romanisation, in alphabetical order. The hard and soft signs are dropped.
CYRILLIC_TO_LATIN = dict(
    zip(
        "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
        "a,b,v,g,d,e,yo,zh,z,i,y,k,l,m,n,o,p,r,s,t,u,f,kh,ts,ch,sh,shch,,y,,e,yu,ya".split(
            ","
        ),
    )
)
# Names that are translated rather than transliterated.
_CONVENTIONAL_NAMES = {
    "Москва": "Moscow",
    "Санкт-Петербург": "Saint Petersburg",
    "Ростов-на-Дону": "Rostov-on-Don",
}
_OTHER_PLACES = {"Россия": "Russia", "Удалённо": "Remote", "Удаленно": "Remote"}

# The place that each region is named after. Irregular adjective stems are given as "place:stem".
_OBLASTS = """Амур, Архангельск, Астрахань, Белгород, Брянск, Владимир, Волгоград, Вологда:Вологод, Воронеж, Иваново,
    Иркутск, Калининград, Калуга:Калуж, Кемерово, Киров, Кострома, Курган, Курск, Ленинград, Липецк, Магадан,
    Москва:Москов, Мурманск, Нижний Новгород:Нижегород, Новгород, Новосибирск, Омск, Оренбург, Орёл:Орлов, Пенза:Пензен,
    Псков, Ростов, Рязань, Самара, Саратов, Сахалин, Свердловск, Смоленск, Тамбов, Тверь, Томск, Тула:Туль, Тюмень,
    Ульяновск, Челябинск, Ярославль:Ярослав"""
_KRAIS = "Алтай, Забайкальский, Камчатка:Камчат, Краснодар, Красноярск, Пермь, Приморский, Ставрополь, Хабаровск"
_REPUBLICS = "Адыгея, Башкортостан, Бурятия, Дагестан, Карелия, Коми, Марий Эл, Мордовия, Татарстан, Хакасия"
# Region namesakes that are not current city names.
_NON_CITY_NAMES = (
    "Алтай, Амур, Забайкальский, Камчатка, Ленинград, Приморский, Сахалин, Свердловск"
)
# Large cities that no region is named after.
_CITIES = """Барнаул, Владивосток, Екатеринбург, Ижевск, Иннополис, Казань, Махачкала, Набережные Челны, Новокузнецк,
    Петрозаводск, Ростов-на-Дону, Санкт-Петербург, Саранск, Сочи, Сургут, Тольятти, Улан-Удэ, Уфа, Чебоксары, Якутск"""
# City name formats used by the sources.
_CITY_SPELLINGS = ("{}", "{},", "г. {}", "Город {}")


def english_names() -> dict[str, str]:
    """Return a mapping from every known spelling of a place to its English name."""
    names = dict(_OTHER_PLACES)
    cities = _split_names(_CITIES)
    for regions, suffix, region_type in (
        (_OBLASTS, "ая область", "Oblast"),
        (_KRAIS, "ий край", "Krai"),
    ):
        for place, _, stem in (entry.partition(":") for entry in _split_names(regions)):
            names[_adjective_stem(stem or place) + suffix] = (
                f"{_to_english(place)} {region_type}"
            )
            if place not in _split_names(_NON_CITY_NAMES):
                cities.append(place)
    names |= {
        f"Республика {place}": _to_english(place) for place in _split_names(_REPUBLICS)
    }
    return names | {
        spelling.format(city): _to_english(city)
        for city in cities
        for spelling in _CITY_SPELLINGS
    }


def _split_names(text: str) -> list[str]:
    return [entry.strip() for entry in text.split(",")]


def _adjective_stem(place: str) -> str:
    stem = re.sub("(ий|[ао]|(?<!л)ь)$", "", place)
    return stem if stem.endswith(("ск", "цк")) else stem + "ск"


def _to_english(place: str) -> str:
    normalized = re.sub(
        r"ия\b",
        "иа",
        re.sub(r"(?<=[кн])ий\b", "ы", re.sub(r"\bе", "йе", place.lower())),
    )
    return (
        _CONVENTIONAL_NAMES.get(place)
        or normalized.translate(str.maketrans(CYRILLIC_TO_LATIN)).title()
    )
