"""Category classes of decoded names used by the per-incident roll-ups.

Names must equal the decoded lookup names exactly. These lists define the model's count
features and can be replaced by callers of the roll-up operators.
"""

# Weapon classes: feature name -> weapon type names it counts.
WEAPON_CLASSES = {
    "firearms": ("Firearm", "Firearm (Automatic)", "Handgun", "Handgun (Automatic)", "Rifle",
                 "Shotgun", "Other Firearm"),
    "feet_and_fists": ("Personal Weapons",),
    "edged_weapon": ("Knife/Cutting Instrument",),
    "vehicle_as_weapon": ("Motor Vehicle/Vessel",),
    "blunt_weapon": ("Blunt Object",),
    "weaponized_fire": ("Fire/Incendiary Device",),
    "weapons_unknown": ("Unknown",),
    "choked_or_strangled": ("Asphyxiation",),
    "poison": ("Drugs/Narcotics/Sleeping Pills", "Poison"),
    "other_weapon": ("Other",),
}

# Suspect-using classes: feature name -> using-list names it counts.
SUBSTANCE_CLASSES = {
    "suspect_using_phone": ("Computer Equipment (Handheld Devices)",),
    "suspect_drinking_alc": ("Alcohol",),
    "suspect_illegal_drug": ("Drugs/Narcotics",),
}

# Property loss classes: feature name -> property loss type names it counts.
PROPERTY_LOSS_CLASSES = {
    "prop_destruction": ("Destroyed/Damaged/Vandalized", "Burned"),
    "taken_by_cops": ("Seized",),
    "looted_remains": ("Stolen/Etc",),
}

# Criminal-act name meaning no gang involvement, and the bias name meaning no bias.
NO_BIAS_NAME = "None (no bias)"
