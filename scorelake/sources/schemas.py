"""Explicit DDL schemas for streaming and CSV sources."""

LANDING_FILES = "file_path string, arrived_at timestamp_ntz, file_bytes binary"

FIELD_IMAGES = "image_id string, batch_id bigint, pixels array<array<array<double>>>"

SCORING_REQUESTS = (
    "request_id bigint, field_id string, received_at timestamp_ntz, body string"
)

PREDICTION_LOG = (
    "entry_id bigint, field_id string, final_precipitation double, ph_level double, "
    "nitrogen_content double, organic_matter double, target_label string, confidence string, "
    "logged_at timestamp_ntz"
)

AUDIT_LINES = "line_id bigint, log_file string, line_text string"
