"""Category labels the analyses test against.

Labels are matched exactly as the extract writes them: no trimming and no case
folding, so 'POSITIVE' is not 'Positive' and 'Motorcycle' is not 'MOTORCYCLE'.
"""

# Body styles that count as cars (pickups, trucks, buses and motorcycles do not).
CAR_BODY_STYLES = (
    "PASSENGER CAR, 4-DOOR",
    "PASSENGER CAR, 2-DOOR",
    "SPORT UTILITY VEHICLE",
    "VAN",
    "POLICE CAR/TRUCK",
    "NEV-NEIGHBORHOOD ELECTRIC VEHICLE",
)

# Licence types that make a licence valid, together with a class not listed below.
VALID_LICENCE_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

# Licence classes that make an otherwise valid licence invalid.
INVALID_LICENCE_CLASSES = ("UNKNOWN", "UNLICENSED")

# Injury severities that do not count as an injury; every other non-null value does.
NON_INJURY_SEVERITIES = ("NOT INJURED", "UNKNOWN")

KILLED = "KILLED"
MALE = "MALE"
FEMALE = "FEMALE"
DRIVER = "DRIVER"
AIRBAG_NOT_DEPLOYED = "NOT DEPLOYED"
ALCOHOL_POSITIVE = "Positive"
HIT_AND_RUN = "Y"

# Substrings searched case-sensitively in free text.
MOTORCYCLE_TEXT = "MOTORCYCLE"
INSURANCE_TEXT = "INSURANCE"
SPEED_TEXT = "SPEED"
