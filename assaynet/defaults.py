"""Default settings shared by every job."""

# Mappings from raw diagnosis code to class index, and from class index to display name.
LABEL_CODES = {"B": 0, "M": 1}
CLASS_NAMES = {0: "Benign", 1: "Malignant"}

# Preparation: features per specimen, validation split fraction, and the global random seed.
FEATURE_COUNT = 30
VALIDATION_FRACTION = 0.2
SEED = 42

# Training. The learning rate applies to each row; the class weight applies to class 1.
HIDDEN_LAYERS = (32, 16)
EPOCHS = 1000
EPOCHS_WITHOUT_EARLY_STOPPING = 100
LEARNING_RATE = 0.001
CLASS_WEIGHT = 2.0

# Loss functions clip probabilities to [EPSILON, 1 - EPSILON].
EPSILON = 1e-15

# Decision thresholds: the default, the tuning candidates, and the fallback if none is useful.
THRESHOLD = 0.4
THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7)
FALLBACK_THRESHOLD = 0.5

# The tuning objective prioritises detecting positive cases over avoiding false positives.
SENSITIVITY_WEIGHT = 0.7
SPECIFICITY_WEIGHT = 0.3

# Quality gate limits, and the number of predictions to preview.
MAX_FALSE_NEGATIVES = 5
MIN_SENSITIVITY = 0.8
PREVIEW_SIZE = 50
