"""Load configuration, with default allowed values for the Brazilian weekly bulletin."""

from dataclasses import dataclass
from datetime import date

# Brazil's 26 states and its federal district, spelled as in the bulletin.
STATES = (
    "ACRE",
    "ALAGOAS",
    "AMAPA",
    "AMAZONAS",
    "BAHIA",
    "CEARA",
    "DISTRITO FEDERAL",
    "ESPIRITO SANTO",
    "GOIAS",
    "MARANHAO",
    "MATO GROSSO",
    "MATO GROSSO DO SUL",
    "MINAS GERAIS",
    "PARA",
    "PARAIBA",
    "PARANA",
    "PERNAMBUCO",
    "PIAUI",
    "RIO DE JANEIRO",
    "RIO GRANDE DO NORTE",
    "RIO GRANDE DO SUL",
    "RONDONIA",
    "RORAIMA",
    "SANTA CATARINA",
    "SAO PAULO",
    "SERGIPE",
    "TOCANTINS",
)

# The five fuels sold by the litre at stations. Bottled and natural gas have other units.
ETHANOL = "ETANOL HIDRATADO"
ADDITIVE_PETROL = "GASOLINA ADITIVADA"
PETROL = "GASOLINA COMUM"
DIESEL = "OLEO DIESEL"
DIESEL_S10 = "OLEO DIESEL S10"
STATION_FUELS = (ETHANOL, ADDITIVE_PETROL, PETROL, DIESEL, DIESEL_S10)


@dataclass(frozen=True)
class LoadConfig:
    """Filter and validation settings for a load. All strings are matched exactly."""

    states: tuple[str, ...] = STATES
    products: tuple[str, ...] = STATION_FUELS
    units: tuple[str, ...] = ("R$/l",)
    # Placeholders that the publisher uses for missing values.
    null_tokens: tuple[str, ...] = ("-",)
    # Initial watermark: the day before the first published week, so the first load is a full load.
    default_mark: date = date(2012, 12, 29)

    @classmethod
    def from_settings(cls, settings: dict) -> "LoadConfig":
        """Build a config from parsed JSON: lists of strings, and an ISO date for `default_mark`."""
        kwargs = {}
        for name, value in settings.items():
            if name == "default_mark":
                kwargs[name] = date.fromisoformat(value)
            elif isinstance(value, list):
                kwargs[name] = tuple(value)
            else:
                raise ValueError(f"setting {name!r} must be a list, not {value!r}")
        return cls(**kwargs)
