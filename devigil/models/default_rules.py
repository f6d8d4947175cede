"""Default rules for replacement heart valves and pulse oximeters, used when no rule tables are given."""

from __future__ import annotations

from devigil.models.categories import ProblemRule, ProblemRules
from devigil.models.names import NameRule, NameRules
from devigil.models.reports import DEATH, INJURY

# Case-insensitive brand patterns, evaluated in order, mapped to their standard names.
BRANDS = {
    "%PERIMOUNT%": "Carpentier-Edwards Perimount Bioprosthesis",
    "%INTUITY%": "Edwards Intuity Elite Valve System",
    "%MITRIS%": "Mitris Reslia Mitral Valve",
    "%PRIMA%": "Edwards Prima Plus Stentless Bioprosthesis",
    "%SAPIEN%": "Sapien Transcatheter Heart Valve",
    "%HANCOCK%": "Hancock II Bioprosthesis",
    "%MOSAIC%": "Mosaic Bioprosthesis",
    "%FREESTYLE%": "Freestyle Aortic Root Bioprosthesis",
    "%AVALUS%": "Avalus Bioprosthesis",
    "%FORE%SIGHT%": "Fore-Sight Tissue Oximeter",
    "%INVOS%": "INVOS Cerebral/Somatic Oximeter",
}

# Placeholders that reporters enter for an unknown brand, matched exactly and after the patterns above.
JUNK_BRANDS = (
    "NI",
    "SEE H10",
    "UNKNOWN",
    "UNKNOWN MITRAL VALVE",
    "UNKNOWN PROSTHESIS HEART VALVE",
    "UNSPECIFIED INVOS PRODUCT",
)

# Case-insensitive manufacturer patterns, evaluated in order; None marks a junk value.
MANUFACTURERS = {
    "": None,
    "UNKNOWN": None,
    "REPLACEMENT HEART-VALVE": None,
    "EMAIL ADDRESS%": None,
    "EDWARDS%": "Edwards Lifesciences",
    "COVIDIEN%": "Covidien",
    "MEDTRONIC%": "Medtronic",
    "JIANGYIN SINBON%": "Jiangyin Sinbon Electronics Co",
}

BOTH = (DEATH, INJURY)
DEATH_ONLY = (DEATH,)
INJURY_ONLY = (INJURY,)

# Clinical outcomes in evaluation order: category, root cause priority, event types, patterns of coded terms.
PATIENT_CATEGORIES = (
    (
        "Insufficient Information",
        9,
        BOTH,
        (
            "Insufficient Information",
            "Appropriate Term / Code Not Available",
            "No Clinical Signs, Symptoms or Conditions",
            "Unspecified Nervous System Problem",
        ),
    ),
    (
        "Valve Dysfunction",
        1,
        BOTH,
        (
            "%Valve Stenosis%",
            "%Valve Insufficiency%",
            "%Regurgitation%",
            "%Transvalvular Pressure Gradient%",
        ),
    ),
    (
        "Thromboembolic",
        3,
        BOTH,
        (
            "%Thrombosis%",
            "%Thrombus%",
            "%Thromboembolism%",
            "%Stroke%",
            "%CVA%",
            "%Embolism%",
            "%Embolus%",
            "%Myocardial Infarction%",
            "%Transient Ischemic Attack%",
            "%Ischemic Heart Disease%",
        ),
    ),
    ("Thromboembolic", 3, DEATH_ONLY, ("%Ischemia%",)),
    (
        "Infectious",
        4,
        BOTH,
        ("%Endocarditis%", "%Sepsis%", "%Infection%", "%Fever%", "%Chills%"),
    ),
    ("Infectious", 4, DEATH_ONLY, ("%Septic Shock%",)),
    (
        "Cardiac Rhythm / Electrical",
        6,
        BOTH,
        (
            "%Arrhythmia%",
            "%Fibrillation%",
            "%Flutter%",
            "%Heart Block%",
            "%Bradycardia%",
            "%Tachycardia%",
            "%EKG%",
            "%ECG%",
            "%Irregular Pulse%",
        ),
    ),
    (
        "Heart Failure / Hemodynamic",
        7,
        BOTH,
        (
            "%Heart Failure%",
            "%Cardiogenic Shock%",
            "%Cardiac Arrest%",
            "%Low Cardiac Output%",
            "%Hypotension%",
            "%Cardiomyopathy%",
            "%Hypovolemic Shock%",
        ),
    ),
    (
        "Structural / Mechanical",
        2,
        BOTH,
        (
            "%Aneurysm%",
            "%Pseudoaneurysm%",
            "%Cusp Tear%",
            "%Perforation%",
            "%Dissection%",
            "%Calcification%",
            "%Calcium Deposits%",
            "%Fibrosis%",
            "%Obstruction%",
            "%Occlusion%",
            "%Failure of Implant%",
            "%Graft failure%",
            "%Foreign Body Reaction%",
            "%Pannus%",
            "Stenosis",
        ),
    ),
    ("Structural / Mechanical", 2, DEATH_ONLY, ("%Rupture%", "%Laceration%")),
    (
        "Hemorrhagic / Bleeding",
        5,
        BOTH,
        (
            "%Hemorrhage%",
            "%Bleeding%",
            "%Blood Loss%",
            "%Anemia%",
            "%Cardiac Tamponade%",
            "%Hemothorax%",
            "%Pericardial Effusion%",
        ),
    ),
)

# Failure modes in evaluation order: category, root cause priority, event types, coded terms.
PRODUCT_CATEGORIES = (
    (
        "Procedural / Anatomy",
        1,
        BOTH,
        (
            "Patient Device Interaction Problem",
            "Patient-Device Incompatibility",
            "Inadequacy of Device Shape and/or Size",
            "Entrapment of Device",
        ),
    ),
    (
        "Procedural / Anatomy",
        1,
        INJURY_ONLY,
        (
            "Device Handling Problem",
            "Improper or Incorrect Procedure or Method",
            "Labelling, Instructions for Use or Training Problem",
        ),
    ),
    ("Critical Structural Failure", 2, BOTH, ("Degraded", "Mechanical Jam")),
    (
        "Critical Structural Failure",
        2,
        INJURY_ONLY,
        (
            "Break",
            "Fracture",
            "Material Split, Cut or Torn",
            "Material Separation",
            "Detachment of Device or Device Component",
            "Device Dislodged or Dislocated",
            "Difficult to Open or Close",
            "Migration",
            "Mechanical Problem",
        ),
    ),
    (
        "Biological / Infection",
        3,
        INJURY_ONLY,
        (
            "Microbial Contamination of Device",
            "Device Appears to Trigger Rejection",
        ),
    ),
    (
        "Hemodynamic / Functional",
        3,
        DEATH_ONLY,
        (
            "Device Stenosis",
            "Calcified",
            "Intravalvular regurgitation",
            "Gradient Increase",
        ),
    ),
    (
        "Hemodynamic / Functional",
        4,
        INJURY_ONLY,
        (
            "Device Stenosis",
            "Calcified",
            "Intravalvular regurgitation",
            "Gradient Increase",
            "Perivalvular Leak",
            "Fluid/Blood Leak",
            "Thickening of Material",
            "Incomplete Coaptation",
            "Mechanics Altered",
            "Therapeutic or Diagnostic Output Failure",
        ),
    ),
)


def get_default_name_rules() -> NameRules:
    """Return the default brand and manufacturer rules, with ids assigned in definition order."""
    entries = [
        *[("brand", pattern, True, name) for pattern, name in BRANDS.items()],
        *[("brand", placeholder, False, None) for placeholder in JUNK_BRANDS],
        *[
            ("manufacturer", pattern, True, name)
            for pattern, name in MANUFACTURERS.items()
        ],
    ]
    return NameRules(
        NameRule(rule_id, *entry) for rule_id, entry in enumerate(entries, start=1)
    )


def get_default_problem_rules() -> ProblemRules:
    """Return the default problem category rules, with ids assigned in definition order."""
    entries = [
        (side, event_type, pattern, category, priority)
        for side, categories in (
            ("patient", PATIENT_CATEGORIES),
            ("product", PRODUCT_CATEGORIES),
        )
        for category, priority, event_types, patterns in categories
        for event_type in event_types
        for pattern in patterns
    ]
    return ProblemRules(
        ProblemRule(rule_id, *entry) for rule_id, entry in enumerate(entries, start=1)
    )
