SELECT language, bytes, percentage FROM ({{language_percentages}}) ORDER BY bytes DESC NULLS FIRST, language
