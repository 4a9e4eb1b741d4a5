-- uses: verdicts
SELECT topic, msg_partition, msg_offset, verdict, if(verdict = 'valid', NULL, msg_value) AS payload FROM verdicts
