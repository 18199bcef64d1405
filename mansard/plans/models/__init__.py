"""Statistical models fitted on the cleaned sales."""

# Predictive models are trained on earlier years and evaluated from this year onward.
TEST_YEAR = 2024
