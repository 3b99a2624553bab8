-- Records published for every non-null traffic line.
SELECT 'test01' AS topic, line AS value FROM traffic_lines WHERE line IS NOT NULL
