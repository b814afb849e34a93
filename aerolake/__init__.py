"""aerolake: flight-booking analytics on Spark.

The library turns raw booking events (JSON lines) and an airport reference
file (headerless CSV) into three keyed stores -- flights, passengers and the
booking-status history -- and reports confirmed passengers of a carrier's
departures from a country by destination, local weekday and season.

Every step is a DataFrame-to-DataFrame function built from Spark SQL
expressions, so Catalyst plans the whole job; I/O sits at the edges in
``aerolake.sources``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
