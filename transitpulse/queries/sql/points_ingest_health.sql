SELECT poll_id,
       concat('pipeline_health,feed=next_departures_global,source=', regexp_replace(source, $escaped), ' ',
              'fetch_ms=' || fetch_ms || 'i,', 'hdfs_ms=' || hdfs_ms || 'i,', 'kafka_offset=' || kafka_offset || 'i,',
              'kafka_partition=' || kafka_partition || 'i,', 'payload_bytes=' || payload_bytes || 'i,',
              'success=1i ', epoch_us(polled_at)::HUGEINT * 1000) AS point
FROM ($polls)
WHERE ok
