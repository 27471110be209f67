"""The subscription-propensity classifier: encoding, distributed training, scoring, tuning."""
