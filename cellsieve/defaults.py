"""Default settings for the training and evaluation jobs."""

MODEL_VERSION = "v1.0"
SEED = 42

# Model input limits: code points at scoring time, and tokens including [CLS] and [SEP].
MAX_CHARS = 512
MAX_TOKENS = 512

# Evaluation.
THRESHOLD = 0.5
MAIN_TEST_SET = "test_model"
SAMPLE_SIZE = 5000
HISTOGRAM_BINS = 50

# Training.
TEST_FRACTION = 0.2
EPOCHS = 10
WEIGHT_DECAY = 0.001

# Example inputs used to smoke-test a model in the training and inspection jobs.
TRAINING_EXAMPLE = "Test example for prediction."
INSPECTION_EXAMPLE = "SELECT * FROM users;"
