"""Constants shared by the jobs; each job also takes them as parameters."""

# The three sentiment labels, in the order of the distribution report.
LABELS = ("Positive", "Negative", "Neutral")

# Stack order of the regional chart: Positive, Neutral, Negative.
STACK_ORDER = ("Positive", "Neutral", "Negative")

# A model confidence strictly below this turns a label into Neutral.
NEUTRAL_THRESHOLD = 0.94

# Region text meaning "unknown".
UNKNOWN_REGION = "未知"

# Label that may stand before the region of a reply.
REGION_LABEL = "IP属地："

# A region needs this many clean comments to enter the regional report.
MIN_REGION_COMMENTS = 50

# Number of regions in the regional report.
TOP_REGIONS = 15

# Number of keywords in the analysis summary.
TOP_KEYWORDS = 12

# Number of timeline segments in the analysis summary.
TIMELINE_SEGMENTS = 6

# Consecutive unproductive polls after which a crawl stops.
STALL_LIMIT = 15

# Model input cut, in model tokens, and inference batch size.
MAX_MODEL_TOKENS = 512
INFERENCE_BATCH = 8

# Date-time layout of archive timestamps.
ARCHIVE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
