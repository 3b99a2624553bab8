-- Records of the word topics with decoded values.
SELECT topic, "partition", "offset", "timestamp", decode(value) AS value
FROM topic_records WHERE topic IN ('wc-input', 'wc-input-b')
